WITH steps AS (
  SELECT *, lead(pickup_second) OVER (PARTITION BY year, month, taxi_type ORDER BY pickup_second)
    AS next_second,
    date_diff('second', pickup_second, next_second) AS gap
  FROM (SELECT DISTINCT year, month, taxi_type, pickup_second FROM clean_trips)
)
SELECT year, month, taxi_type,
  (day(last_day(make_date(year, month, 1))) - count(DISTINCT pickup_second::DATE))::INTEGER
    AS empty_days,
  first(pickup_second ORDER BY gap DESC, pickup_second) FILTER (gap > 0) AS gap_start,
  first(next_second ORDER BY gap DESC, pickup_second) FILTER (gap > 0) AS gap_end,
  max(gap) AS gap_seconds
FROM steps GROUP BY year, month, taxi_type
