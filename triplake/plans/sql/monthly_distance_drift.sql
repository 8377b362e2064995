WITH counts AS (
  SELECT year * 12 + month AS number, taxi_type, floor(trip_distance) AS mile, count(*) AS trips
  FROM clean_trips GROUP BY ALL
), shares AS (
  SELECT *, trips / sum(trips) OVER (PARTITION BY number, taxi_type) AS share FROM counts
), overlaps_found AS (
  SELECT a.number, a.taxi_type, sum(if(a.mile = b.mile, least(a.share, b.share), 0)) AS overlap
  FROM shares a JOIN shares b ON b.number = a.number - 1 AND b.taxi_type = a.taxi_type GROUP BY ALL
)
SELECT year, month, m.taxi_type, total_trips, overlap
FROM period_metrics m
LEFT JOIN overlaps_found o ON o.number = year * 12 + month AND o.taxi_type = m.taxi_type
