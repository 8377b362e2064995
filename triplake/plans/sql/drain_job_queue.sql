WITH checked AS (
  SELECT m.*,
    CASE WHEN route = 'malformed' THEN 'the message is no JSON object, or its input_path is not text'
         WHEN route = 'skipped' THEN NULL
         WHEN NOT regexp_matches(source_file, '[0-9]{4}-[0-9]{2}')
           THEN 'the file name holds no year and month'
         WHEN a.file_name IS NULL THEN 'no such file'
         WHEN len(missing_columns) > 0
           THEN 'missing columns: ' || array_to_string(missing_columns, ', ')
             || '; available: ' || coalesce(array_to_string(names, ', '), '') END AS error
  FROM routed_messages m LEFT JOIN archive_checks a ON a.file_name = m.source_file
)
SELECT message_key, input_path,
  CASE WHEN route <> 'runnable' THEN route
       WHEN error IS NOT NULL THEN 'failed'
       WHEN source_file IN (SELECT source_file FROM clean_trips) THEN 'succeeded'
       ELSE 'empty' END AS outcome,
  error
FROM checked
