SELECT source_file, trip_ref, taxi_type
FROM raw_trips
