SELECT source_file, trip_ref, party_size AS passenger_count
FROM raw_trips
