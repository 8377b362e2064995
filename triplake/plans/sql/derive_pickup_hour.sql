SELECT source_file, trip_ref, pickup_hour
FROM raw_trips
