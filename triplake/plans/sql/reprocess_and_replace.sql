SELECT year, month, taxi_type,
  if((year, month, taxi_type) IN (SELECT (year, month, taxi_type) FROM stored_metrics),
    'replaced', 'inserted') AS action,
  total_trips, avg_distance, avg_fare, total_revenue, max_distance, min_distance
FROM period_metrics
UNION ALL
SELECT year, month, taxi_type, 'kept',
  total_trips, avg_distance, avg_fare, total_revenue, max_distance, min_distance
FROM stored_metrics s
WHERE NOT EXISTS (
  FROM raw_trips r WHERE r.file_year = s.year AND r.file_month = s.month AND r.taxi_type = s.taxi_type
)
