SELECT year, month, taxi_type, count(*) AS distinct_trips, sum(total_amount) AS total_revenue
FROM (
  SELECT DISTINCT year, month, taxi_type, pickup_datetime, dropoff_datetime, pu_location_id,
    do_location_id, trip_distance, fare_amount, total_amount
  FROM clean_trips
)
GROUP BY ALL
