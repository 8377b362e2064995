SELECT year, month, taxi_type, written_at AS last_written_at, count(*) AS newer_files,
  first(file_name ORDER BY modified_at DESC, file_name DESC) AS newest_file,
  max(modified_at) AS newest_modified_at
FROM newest_metrics JOIN archive_periods USING (year, month, taxi_type)
WHERE modified_at > written_at GROUP BY ALL
