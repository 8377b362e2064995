WITH demand AS (
  SELECT year, month, taxi_type, count(*) AS requests, count(DISTINCT viewer_id) AS viewers,
    max(requested_at) AS last_requested_at, archive_exists
  FROM request_state SEMI JOIN selectable USING (year, month, taxi_type)
  WHERE NOT output_exists GROUP BY ALL
)
SELECT *, row_number() OVER (
  ORDER BY viewers DESC, requests DESC, year DESC, month DESC, taxi_type
)::INTEGER AS priority
FROM demand
