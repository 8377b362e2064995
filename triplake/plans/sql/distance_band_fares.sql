SELECT year, taxi_type,
  CASE WHEN trip_distance < 1 THEN 0 WHEN trip_distance < 2 THEN 1 WHEN trip_distance < 5 THEN 2
       WHEN trip_distance < 10 THEN 5 WHEN trip_distance < 20 THEN 10 ELSE 20 END AS band_start,
  count(*) AS total_trips, avg(fare_amount) AS avg_fare,
  sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM clean_trips WHERE NOT isnan(fare_amount) GROUP BY ALL
