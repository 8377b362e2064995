SELECT year, month, taxi_type, count(*) AS requests, archive_exists AS success,
  if(archive_exists, 'The file was handed over for processing.', 'The file is not in the archive.')
    AS message,
  archive_key AS source, raw_key AS destination
FROM request_state WHERE file_name IS NOT NULL AND NOT output_exists GROUP BY ALL
