SELECT year, month, taxi_type,
  count(*) AS total_trips, avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare,
  sum(total_amount) AS total_revenue, max(trip_distance) AS max_distance,
  min(trip_distance) AS min_distance
FROM clean_trips
GROUP BY GROUPING SETS (
  (year, month, taxi_type), (year, month), (year, taxi_type), (year), (taxi_type), ()
)
HAVING count(*) > 0
