SELECT event_id, event_time, input_path, 'queue/arrival-' || event_id || '.json' AS message_key,
  json_object('input_path', input_path)::VARCHAR AS body
FROM created_files
