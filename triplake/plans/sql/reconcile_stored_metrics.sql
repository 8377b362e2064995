SELECT year, month, taxi_type, s.total_trips AS stored_trips, r.total_trips AS raw_trips,
  s.total_revenue AS stored_revenue, r.total_revenue AS raw_revenue,
  CASE WHEN r.total_trips IS NULL THEN 'only_stored'
       WHEN s.object_key IS NULL THEN 'only_raw'
       WHEN s.total_trips = r.total_trips AND abs(s.total_revenue - r.total_revenue) < 0.005 THEN 'match'
       ELSE 'differs' END AS verdict
FROM newest_metrics s FULL JOIN period_metrics r USING (year, month, taxi_type)
