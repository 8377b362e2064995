SELECT taxi_type, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, trip_distance,
  fare_amount, total_amount, min(trip_ref) AS trip_ref, count(*) AS copies,
  count(DISTINCT source_file) AS files
FROM clean_trips GROUP BY ALL
