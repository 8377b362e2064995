SELECT source_file, trip_ref, total_amount
FROM raw_trips WHERE total_amount > 0
