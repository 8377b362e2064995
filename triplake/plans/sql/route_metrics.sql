WITH routes AS (
  SELECT pu_location_id, do_location_id, count(*) AS total_trips, avg(trip_distance) AS avg_distance,
    avg(trip_duration) AS avg_duration, sum(total_amount) AS total_revenue
  FROM routed_trips GROUP BY ALL
)
SELECT r.pu_location_id, r.do_location_id, p.zone_name AS pu_zone, d.zone_name AS do_zone,
  r.total_trips, coalesce(back.total_trips, 0) AS return_trips, r.avg_distance, r.avg_duration,
  r.total_revenue
FROM routes r
LEFT JOIN routes back
  ON back.pu_location_id = r.do_location_id AND back.do_location_id = r.pu_location_id
LEFT JOIN taxi_zones p ON p.location_id = r.pu_location_id
LEFT JOIN taxi_zones d ON d.location_id = r.do_location_id
