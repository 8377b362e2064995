SELECT source_file, trip_ref, pickup_datetime, dropoff_datetime
FROM raw_trips WHERE seconds > 0
