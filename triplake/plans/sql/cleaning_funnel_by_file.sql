SELECT source_file, count(*) AS raw_rows,
  count(*) FILTER (reason = 'file_name') AS bad_file_name,
  count(*) FILTER (reason = 'period') AS bad_period,
  count(*) FILTER (reason = 'duration') AS bad_duration,
  count(*) FILTER (reason = 'distance') AS bad_distance,
  count(*) FILTER (reason = 'fare') AS bad_fare,
  count(*) FILTER (reason = 'total') AS bad_total,
  count(*) FILTER (reason IS NULL) AS kept, kept / raw_rows AS kept_share
FROM raw_trips GROUP BY source_file
