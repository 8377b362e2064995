SELECT source_file, trip_ref, file_year, file_month
FROM raw_trips
