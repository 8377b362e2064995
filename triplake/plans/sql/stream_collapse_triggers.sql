SELECT year, month, taxi_type, date_trunc('hour', requested_at) AS hour_start,
  first(request_id ORDER BY requested_at, request_id) AS first_request_id, count(*) - 1 AS suppressed
FROM request_state WHERE status = 'processing_triggered' GROUP BY ALL
