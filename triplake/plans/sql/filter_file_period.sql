SELECT source_file, trip_ref, pickup_datetime
FROM raw_trips WHERE year = file_year AND month = file_month
