SELECT message_key, route, input_path,
  CASE WHEN route <> 'malformed' THEN replace(message_key, 'queue/', 'processed/') END AS ack_key
FROM routed_messages
