SELECT event_id, object_key, event_time,
  first(message_key ORDER BY enqueued_at, message_key) AS message_key,
  (epoch_us(min(enqueued_at)) - epoch_us(event_time)) / 1e6 AS lag_seconds
FROM created_files a LEFT JOIN routed_messages m ON m.input_path = a.input_path
  AND enqueued_at BETWEEN event_time AND event_time + INTERVAL 10 MINUTES
GROUP BY event_id, object_key, event_time
