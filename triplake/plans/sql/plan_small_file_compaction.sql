SELECT year, month, taxi_type, count(*) AS files,
  count(*) FILTER (size_bytes < 33554432) AS small_files, sum(size_bytes)::BIGINT AS total_bytes,
  ceil(total_bytes / 134217728)::BIGINT AS target_files,
  files > target_files AND small_files >= 2 AS needs_compaction
FROM trip_files
WHERE size_bytes > 0 AND NOT contains(name, '/') AND name[1] NOT IN ('_', '.')
GROUP BY year, month, taxi_type
