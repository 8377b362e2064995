SELECT year, borough, count(*) FILTER (taxi_type = 'yellow') AS yellow_trips,
  count(*) FILTER (taxi_type = 'green') AS green_trips,
  count(*) FILTER (taxi_type = 'unknown') AS unknown_trips, green_trips / count(*) AS green_share
FROM clean_trips LEFT JOIN taxi_zones ON location_id = pu_location_id GROUP BY year, borough
