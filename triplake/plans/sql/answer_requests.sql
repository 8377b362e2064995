SELECT request_id, r.year, r.month, r.taxi_type, status,
  CASE status WHEN 'ready' THEN 'The metrics are ready.'
              WHEN 'processing_triggered' THEN 'The month is being processed. Ask again shortly.'
              ELSE 'The archive has no file for this month.' END AS message,
  n.object_key IS NOT NULL AS has_metrics,
  total_trips, avg_distance, avg_fare, total_revenue, max_distance, min_distance
FROM request_state r
LEFT JOIN newest_metrics n
  ON r.output_exists AND n.year = r.year AND n.month = r.month AND n.taxi_type = r.taxi_type
