SELECT source_file, trip_ref, year, month
FROM raw_trips
