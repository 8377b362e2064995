WITH waits AS (
  SELECT d.do_location_id AS location_id, date_diff('second', d.dropoff_second, p.pickup_second) AS wait
  FROM clean_trips d ASOF LEFT JOIN clean_trips p
    ON p.pu_location_id = d.do_location_id AND d.dropoff_second <= p.pickup_second
  WHERE d.do_location_id IS NOT NULL
)
SELECT location_id, count(*) AS dropoffs, count(wait) AS followed,
  count(*) FILTER (wait <= 600) AS within_10_minutes, avg(wait) AS avg_wait_seconds
FROM waits GROUP BY ALL
