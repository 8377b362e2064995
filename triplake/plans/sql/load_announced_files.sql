SELECT event_id, input_path,
  CASE WHEN a.file_name IS NULL OR len(missing_columns) > 0
         OR NOT regexp_matches(a.file_name, '[0-9]{4}-[0-9]{2}') THEN 'failed'
       WHEN a.file_name IN (SELECT source_file FROM clean_trips) THEN 'succeeded'
       ELSE 'empty' END AS outcome
FROM created_files c LEFT JOIN archive_checks a ON a.file_name = split_part(c.input_path, '/', -1)
