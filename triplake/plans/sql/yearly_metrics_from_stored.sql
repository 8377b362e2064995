SELECT year, taxi_type, count(*)::INTEGER AS months, sum(n.total_trips)::BIGINT AS total_trips,
  sum(n.avg_distance * n.total_trips) FILTER (n.total_trips > 0)
    / sum(n.total_trips) FILTER (n.total_trips > 0 AND n.avg_distance IS NOT NULL) AS avg_distance,
  sum(n.avg_fare * n.total_trips) FILTER (n.total_trips > 0)
    / sum(n.total_trips) FILTER (n.total_trips > 0 AND n.avg_fare IS NOT NULL) AS avg_fare,
  sum(total_revenue) AS total_revenue, max(max_distance) AS max_distance,
  min(min_distance) AS min_distance
FROM newest_metrics n GROUP BY year, taxi_type
