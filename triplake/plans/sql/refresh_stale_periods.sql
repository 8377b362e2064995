WITH stale AS (
  SELECT year, month, taxi_type, first(file_name ORDER BY modified_at DESC, file_name DESC) AS newest_file
  FROM newest_metrics JOIN archive_periods USING (year, month, taxi_type)
  WHERE modified_at > written_at GROUP BY ALL
),
usable AS (
  SELECT year, month, taxi_type, file_name
  FROM archive_periods JOIN archive_checks USING (file_name)
  WHERE len(missing_columns) = 0 AND month BETWEEN 1 AND 12
),
latest AS (
  SELECT year, month, taxi_type, count(*) AS total_trips, avg(trip_distance) AS avg_distance,
    avg(fare_amount) AS avg_fare, sum(total_amount) AS total_revenue,
    max(trip_distance) AS max_distance, min(trip_distance) AS min_distance
  FROM clean_trips WHERE source_file IN (SELECT file_name FROM usable) GROUP BY ALL
  UNION ALL
  SELECT year, month, taxi_type, total_trips, avg_distance, avg_fare, total_revenue, max_distance, min_distance
  FROM newest_metrics ANTI JOIN usable USING (year, month, taxi_type)
)
SELECT * FROM stale LEFT JOIN latest USING (year, month, taxi_type)
