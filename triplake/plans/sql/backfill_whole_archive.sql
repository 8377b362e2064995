SELECT year, month, taxi_type,
  CASE WHEN output_exists THEN 'skipped'
       WHEN NOT archive_exists THEN 'missing'
       WHEN total_trips IS NULL THEN 'no_trips'
       ELSE 'built' END AS action,
  total_trips, avg_distance, avg_fare, total_revenue, max_distance, min_distance
FROM selectable JOIN period_state USING (year, month, taxi_type)
LEFT JOIN file_metrics ON archive_exists AND NOT output_exists AND source_file = file_name
