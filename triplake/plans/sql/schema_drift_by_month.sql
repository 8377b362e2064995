WITH files AS (
  SELECT file_name, file_columns,
    lag(file_name) OVER (PARTITION BY split_part(file_name, '_', 1) ORDER BY file_name) AS previous_file
  FROM archive_files
  WHERE regexp_full_match(file_name, '(yellow|green)_tripdata_[0-9]{4}-[0-9]{2}[.]parquet')
    AND file_columns IS NOT NULL
), entries AS (
  SELECT file_name, unnest(file_columns) AS entry, generate_subscripts(file_columns, 1) AS place
  FROM files
), types AS (
  SELECT file_name, entry.column_name, arg_min(entry.column_type, place) AS column_type
  FROM entries WHERE entry.column_name IS NOT NULL AND entry.column_type IS NOT NULL GROUP BY ALL
), later AS (
  SELECT file_name, previous_file, column_name, column_type AS new_type
  FROM files JOIN types USING (file_name) WHERE previous_file IS NOT NULL
), earlier AS (
  SELECT f.file_name, previous_file, column_name, column_type AS old_type
  FROM files f JOIN types t ON t.file_name = f.previous_file
)
SELECT file_name, previous_file, column_name,
  CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped' ELSE 'retyped' END
    AS change_kind,
  old_type, new_type
FROM earlier FULL JOIN later USING (file_name, previous_file, column_name)
WHERE old_type IS DISTINCT FROM new_type
