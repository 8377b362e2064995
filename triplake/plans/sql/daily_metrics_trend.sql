WITH daily AS (
  SELECT taxi_type, pickup_datetime::DATE AS pickup_date, count(*) AS trips,
    sum(total_amount) AS revenue
  FROM clean_trips GROUP BY ALL
), calendar AS (
  SELECT taxi_type,
    unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE AS pickup_date
  FROM daily GROUP BY taxi_type
)
SELECT taxi_type, pickup_date, coalesce(trips, 0) AS total_trips,
  coalesce(revenue, 0) AS total_revenue,
  avg(coalesce(trips, 0)) OVER (PARTITION BY taxi_type ORDER BY pickup_date ROWS 6 PRECEDING)
    AS avg_trips_7d
FROM calendar LEFT JOIN daily USING (taxi_type, pickup_date)
