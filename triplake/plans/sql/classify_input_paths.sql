SELECT object_key, lower(split_part(object_key, '/', -1)) AS file_name,
  CASE WHEN contains(file_name, 'yellow') THEN 'yellow'
       WHEN contains(file_name, 'green') THEN 'green'
       ELSE 'unknown' END AS taxi_type,
  TRY_CAST(regexp_extract(file_name, '([0-9]{4})-([0-9]{2})', 1) AS INTEGER) AS file_year,
  TRY_CAST(regexp_extract(file_name, '([0-9]{4})-([0-9]{2})', 2) AS INTEGER) AS file_month,
  file_year IS NOT NULL AS accepted
FROM (SELECT DISTINCT object_key FROM raw_arrivals)
