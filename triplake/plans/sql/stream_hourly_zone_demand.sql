SELECT date_trunc('hour', pickup_datetime) AS hour_start, pu_location_id, count(*) AS total_trips,
  sum(total_amount) AS total_revenue
FROM clean_trips GROUP BY ALL
