SELECT request_id, unnest(['total_trips', 'avg_distance', 'avg_fare', 'total_revenue']) AS metric,
  coalesce(unnest([total_trips::DOUBLE, avg_distance, avg_fare, total_revenue]), 0) AS value
FROM stat_requests JOIN newest_metrics USING (year, month, taxi_type)
