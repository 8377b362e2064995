SELECT year, taxi_type, party_size AS passenger_count, count(*) AS total_trips,
  count(*) FILTER (defaulted) AS defaulted_trips,
  count(*) / sum(count(*)) OVER (PARTITION BY year, taxi_type) AS trip_share
FROM clean_trips GROUP BY 1, 2, 3
