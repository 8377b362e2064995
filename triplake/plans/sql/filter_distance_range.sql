SELECT source_file, trip_ref, trip_distance
FROM raw_trips WHERE trip_distance > 0 AND trip_distance < 100
