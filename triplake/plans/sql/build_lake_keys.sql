SELECT request_id, year, month, taxi_type, file_name, archive_key, raw_key, output_prefix,
  output_path
FROM request_state
