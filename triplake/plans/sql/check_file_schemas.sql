SELECT file_name, pickup_source, dropoff_source, missing_columns,
  NOT list_contains(names, 'passenger_count') AS default_passengers,
  len(missing_columns) = 0 AS accepted
FROM archive_checks
