SELECT distance_limit, year, taxi_type, count(*) AS total_trips, avg(trip_distance) AS avg_distance,
  max(trip_distance) AS max_distance, sum(total_amount) AS total_revenue
FROM raw_trips JOIN (VALUES (25), (50), (100), (200), (1000000)) limits(distance_limit)
  ON trip_distance < distance_limit
WHERE year = file_year AND month = file_month AND seconds > 0 AND trip_distance > 0
  AND fare_amount > 0 AND total_amount > 0
GROUP BY ALL
