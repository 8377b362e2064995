WITH pauses AS (
  SELECT *, requested_at > lag(requested_at) OVER (PARTITION BY viewer_id ORDER BY requested_at)
    + INTERVAL 30 MINUTES AS opens
  FROM stat_requests WHERE viewer_id IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY viewer_id ORDER BY requested_at) AS visit
  FROM pauses
)
SELECT viewer_id, min(requested_at) AS session_start, max(requested_at) AS session_end,
  count(*) AS requests, count(DISTINCT (year, month, taxi_type)) AS distinct_periods
FROM numbered GROUP BY viewer_id, visit
