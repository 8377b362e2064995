WITH history AS (
  SELECT year, month, taxi_type, count(*) AS stored_rows,
    count(DISTINCT (total_trips, avg_distance, avg_fare, total_revenue, max_distance, min_distance))
      AS versions
  FROM stored_metrics GROUP BY ALL
)
SELECT year, month, taxi_type, object_key,
  total_trips, avg_distance, avg_fare, total_revenue, max_distance, min_distance,
  stored_rows, versions
FROM newest_metrics JOIN history USING (year, month, taxi_type)
