SELECT year, month, taxi_type, row_rank, object_key,
  total_trips, avg_distance, avg_fare, total_revenue, max_distance, min_distance
FROM ranked_metrics SEMI JOIN stat_requests USING (year, month, taxi_type)
WHERE row_rank <= 10
