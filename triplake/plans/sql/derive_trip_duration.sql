SELECT source_file, trip_ref, trip_duration
FROM raw_trips
