SELECT year, month, taxi_type, payment_type, count(*) AS total_trips,
  count(*) FILTER (tip_amount > 0) AS tipped_trips, sum(fare_amount) AS fares,
  sum(coalesce(tip_amount, 0)) AS tips, sum(coalesce(tolls_amount, 0)) AS tolls,
  sum(total_amount) AS total_revenue, tips / fares AS tip_rate
FROM clean_trips WHERE layout <> 'dual' GROUP BY 1, 2, 3, 4
