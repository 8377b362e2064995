WITH unfinished AS (
  SELECT year, month, taxi_type, count(*) AS leftover_files
  FROM trip_files ANTI JOIN stored_metrics USING (year, month, taxi_type) GROUP BY ALL
)
SELECT year, month, taxi_type, leftover_files, coalesce(total_trips, 0) AS total_trips,
  avg_distance, avg_fare, total_revenue, max_distance, min_distance
FROM unfinished LEFT JOIN period_metrics USING (year, month, taxi_type)
