WITH ready AS (
  SELECT year, month, taxi_type, min(written_at) AS first_ready_at FROM stored_metrics GROUP BY ALL
), waits AS (
  SELECT *, (epoch_us(first_ready_at) - epoch_us(requested_at)) / 1e6 AS wait
  FROM stat_requests LEFT JOIN ready USING (year, month, taxi_type)
  WHERE year IS NOT NULL AND month IS NOT NULL AND taxi_type IS NOT NULL
)
SELECT year, month, taxi_type, count(*) AS requests, first_ready_at,
  count(*) FILTER (wait <= 0) AS served_at_once, count(*) FILTER (wait > 0) AS waited,
  count(*) FILTER (wait IS NULL) AS never_served,
  avg(wait) FILTER (wait > 0) AS avg_wait_seconds, max(wait) FILTER (wait > 0) AS max_wait_seconds
FROM waits GROUP BY ALL
