WITH events AS (
  SELECT pickup_second AS moment, 1 AS change FROM clean_trips
  UNION ALL SELECT dropoff_second, -1 FROM clean_trips
  UNION ALL SELECT date_trunc('day', pickup_second), 0 FROM clean_trips
), levels AS (
  SELECT moment, count(*) FILTER (change = 1) AS pickups,
    sum(sum(change)) OVER (ORDER BY moment) AS under_way
  FROM events GROUP BY moment
)
SELECT moment::DATE AS trip_date, sum(l.pickups)::BIGINT AS pickups,
  max(under_way)::BIGINT AS peak_trips, first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM levels l GROUP BY 1 HAVING sum(l.pickups) > 0
