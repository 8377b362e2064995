WITH zones AS (
  SELECT year, month, taxi_type, pu_location_id, count(*) AS total_trips,
    sum(total_amount) AS total_revenue
  FROM clean_trips WHERE pu_location_id IS NOT NULL GROUP BY ALL
)
SELECT year, month, taxi_type,
  row_number() OVER (PARTITION BY year, month, taxi_type ORDER BY total_trips DESC, pu_location_id)
    ::INTEGER AS zone_rank,
  pu_location_id, zone_name, borough, total_trips, total_revenue,
  total_trips / sum(total_trips) OVER (PARTITION BY year, month, taxi_type) AS trip_share
FROM zones LEFT JOIN taxi_zones ON location_id = pu_location_id QUALIFY zone_rank <= 10
