SELECT request_id, coalesce(format('{:,}', total_trips), 'N/A') AS total_trips,
  coalesce(printf('%.2f', avg_distance), 'N/A') AS avg_distance,
  coalesce(printf('%.2f', avg_fare), 'N/A') AS avg_fare,
  coalesce(printf('%.2f', total_revenue), 'N/A') AS total_revenue,
  coalesce(printf('%.2f', max_distance), 'N/A') AS max_distance,
  coalesce(printf('%.2f', min_distance), 'N/A') AS min_distance
FROM stat_requests JOIN newest_metrics USING (year, month, taxi_type)
