SELECT year, month, taxi_type,
  rank() OVER (PARTITION BY year, month, taxi_type ORDER BY trip_distance DESC)::INTEGER
    AS distance_rank,
  trip_ref, pickup_datetime, dropoff_datetime, trip_distance, total_amount
FROM clean_trips QUALIFY distance_rank <= 5
