SELECT source_file, year, month, count(*) AS strays,
  count(*) FILTER (NOT EXISTS (
    FROM raw_trips twin
    WHERE twin.year = twin.file_year AND twin.month = twin.file_month
      AND twin.pickup_datetime = stray.pickup_datetime
      AND twin.dropoff_datetime IS NOT DISTINCT FROM stray.dropoff_datetime
      AND twin.trip_distance IS NOT DISTINCT FROM stray.trip_distance
      AND twin.fare_amount IS NOT DISTINCT FROM stray.fare_amount
      AND twin.total_amount IS NOT DISTINCT FROM stray.total_amount
  )) AS lost
FROM raw_trips stray WHERE reason = 'period' AND pickup_datetime IS NOT NULL
GROUP BY source_file, year, month
