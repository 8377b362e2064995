WITH objects AS (
  SELECT 'archive' AS lake_zone, 'archive/taxis/' || file_name AS object_key, size_bytes, modified_at
  FROM archive_files
  UNION ALL SELECT 'processed', object_key, size_bytes, modified_at FROM processed_files
  UNION ALL SELECT 'output', object_key, size_bytes, modified_at FROM output_files
), split AS (
  SELECT *, string_split(object_key, '/') AS segments,
    [f[6:] FOR f IN segments[:-2] IF starts_with(f, 'year=')][1] AS year_text,
    [f[7:] FOR f IN segments[:-2] IF starts_with(f, 'month=')][1] AS month_text,
    [f[11:] FOR f IN segments[:-2] IF starts_with(f, 'taxi_type=')][1] AS taxi_type
  FROM objects
)
SELECT lake_zone, object_key, size_bytes, modified_at,
  CASE WHEN regexp_full_match(year_text, '[0-9]{1,9}') THEN year_text::INTEGER END AS year,
  CASE WHEN regexp_full_match(month_text, '[0-9]{1,9}') THEN month_text::INTEGER END AS month,
  taxi_type,
  size_bytes > 0 AND ends_with(object_key, '.parquet')
    AND len([s FOR s IN segments IF s[1] IN ('_', '.')]) = 0 AS is_data
FROM split
