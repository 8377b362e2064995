SELECT pu_location_id, do_location_id, count(*) AS estimated_trips,
  (sum(count(*)) OVER ())::BIGINT AS all_trips
FROM routed_trips GROUP BY 1, 2 QUALIFY estimated_trips * 500 >= all_trips
