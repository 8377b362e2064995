SELECT source_file, trip_ref, pickup_datetime, dropoff_datetime, trip_distance, fare_amount,
  total_amount
FROM delivered
