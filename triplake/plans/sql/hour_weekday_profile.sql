SELECT taxi_type, isodow(pickup_datetime)::INTEGER AS weekday, pickup_hour, count(*) AS total_trips,
  avg(trip_distance) AS avg_distance, avg(trip_duration) AS avg_duration,
  sum(trip_distance) / (sum(seconds) / 3600) AS speed_mph,
  count(*) / sum(count(*)) OVER (PARTITION BY taxi_type) AS trip_share
FROM clean_trips GROUP BY 1, 2, 3
