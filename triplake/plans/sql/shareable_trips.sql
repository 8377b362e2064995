WITH counted AS (
  SELECT pu_location_id, count(*) OVER (
    PARTITION BY pu_location_id, do_location_id ORDER BY pickup_second
    RANGE BETWEEN INTERVAL 300 SECONDS PRECEDING AND INTERVAL 300 SECONDS FOLLOWING
  ) - 1 AS partners
  FROM routed_trips
)
SELECT pu_location_id, count(*) AS total_trips, count(*) FILTER (partners > 0) AS shareable_trips,
  (sum(partners) // 2)::BIGINT AS partner_pairs
FROM counted GROUP BY ALL
