SELECT source_file, trip_ref, fare_amount
FROM raw_trips WHERE fare_amount > 0
