WITH grid AS (
  SELECT *, year * 12 + month - row_number() OVER (
    PARTITION BY taxi_type, output_exists ORDER BY year, month
  ) AS run
  FROM selectable JOIN period_state USING (year, month, taxi_type)
)
SELECT year, month, taxi_type, archive_exists, output_exists,
  (SELECT count(*) FROM stat_requests r
   WHERE r.year = g.year AND r.month = g.month AND r.taxi_type = g.taxi_type) AS requests,
  if(output_exists, 0, count(*) OVER (PARTITION BY taxi_type, output_exists, run))::INTEGER
    AS gap_months
FROM grid g
