SELECT year, month, taxi_type, total_trips,
  durations[(total_trips * 50 + 99) // 100] AS p50_minutes,
  durations[(total_trips * 90 + 99) // 100] AS p90_minutes,
  durations[(total_trips * 99 + 99) // 100] AS p99_minutes,
  durations[total_trips] AS max_minutes
FROM (
  SELECT year, month, taxi_type, count(*) AS total_trips, list_sort(list(trip_duration)) AS durations
  FROM clean_trips GROUP BY ALL
)
