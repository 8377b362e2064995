SELECT request_id, r.year, r.month, r.taxi_type,
  if(f.source_file IS NULL, status, 'ready') AS status,
  coalesce(n.total_trips, f.total_trips) AS total_trips,
  coalesce(n.avg_distance, f.avg_distance) AS avg_distance,
  coalesce(n.avg_fare, f.avg_fare) AS avg_fare,
  coalesce(n.total_revenue, f.total_revenue) AS total_revenue,
  coalesce(n.max_distance, f.max_distance) AS max_distance,
  coalesce(n.min_distance, f.min_distance) AS min_distance
FROM request_state r
LEFT JOIN newest_metrics n
  ON r.output_exists AND n.year = r.year AND n.month = r.month AND n.taxi_type = r.taxi_type
LEFT JOIN file_metrics f ON r.status = 'processing_triggered' AND f.source_file = r.file_name
WHERE r.taxi_type IN ('yellow', 'green')
