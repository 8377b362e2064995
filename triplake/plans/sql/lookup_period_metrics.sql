SELECT year, month, taxi_type,
  total_trips, avg_distance, avg_fare, total_revenue, max_distance, min_distance
FROM newest_metrics WHERE year = 2019 AND month = 1 AND taxi_type = 'yellow'
