WITH keyed AS (
  SELECT *, (
    source_file, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
    abs(total_amount)
  ) AS charge
  FROM raw_trips
), charges AS (
  SELECT *, row_number() OVER (PARTITION BY charge) AS copy FROM keyed WHERE reason IS NULL
), reversals AS (
  SELECT charge, count(*) AS reversed FROM keyed WHERE total_amount < 0 GROUP BY charge
)
SELECT year, month, taxi_type, count(*) AS total_trips,
  count(*) FILTER (copy <= reversed) AS cancelled_trips, sum(total_amount) AS gross_revenue,
  coalesce(sum(total_amount) FILTER (copy > coalesce(reversed, 0)), 0) AS net_revenue
FROM charges c LEFT JOIN reversals r ON c.charge IS NOT DISTINCT FROM r.charge GROUP BY ALL
