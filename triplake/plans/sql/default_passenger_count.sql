SELECT source_file, trip_ref, if(layout = 'dual', 1, passenger_count) AS passenger_count
FROM raw_trips
