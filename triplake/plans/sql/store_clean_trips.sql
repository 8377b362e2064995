SELECT trip_ref, year, month, taxi_type, pickup_datetime, dropoff_datetime, pickup_hour,
  trip_duration, party_size AS passenger_count, trip_distance, fare_amount, total_amount,
  pu_location_id, do_location_id, tip_amount, trip_type, dispatch_note
FROM clean_trips
