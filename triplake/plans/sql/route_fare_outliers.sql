WITH priced AS (
  SELECT * FROM routed_trips WHERE NOT isnan(fare_amount)
), routes AS (
  SELECT pu_location_id, do_location_id, count(*) AS route_trips,
    list_sort(list(fare_amount))[(count(*) + 1) // 2] AS median_fare
  FROM priced GROUP BY ALL HAVING count(*) >= 10
)
SELECT source_file, trip_ref, pickup_datetime, pu_location_id, do_location_id, fare_amount,
  median_fare, route_trips, if(fare_amount > median_fare, 'high', 'low') AS direction
FROM priced JOIN routes USING (pu_location_id, do_location_id)
WHERE fare_amount > median_fare * 4 OR fare_amount < median_fare / 4
