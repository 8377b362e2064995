SELECT year, month, taxi_type,
  count(*) AS total_trips, avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare,
  sum(total_amount) AS total_revenue, max(trip_distance) AS max_distance,
  min(trip_distance) AS min_distance
FROM clean_trips WHERE source_file IN (SELECT source_file FROM routed_messages) GROUP BY ALL
