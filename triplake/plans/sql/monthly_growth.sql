SELECT m.year, m.month, m.taxi_type, m.total_trips, m.total_revenue,
  m.total_trips / month_before.total_trips AS trips_vs_last_month,
  m.total_trips / year_before.total_trips AS trips_vs_last_year,
  m.total_revenue / year_before.total_revenue AS revenue_vs_last_year,
  (SELECT sum(total_revenue) FROM period_metrics e
   WHERE e.taxi_type = m.taxi_type AND e.year = m.year AND e.month <= m.month) AS revenue_year_to_date
FROM period_metrics m
LEFT JOIN period_metrics month_before ON month_before.taxi_type = m.taxi_type
  AND month_before.year * 12 + month_before.month = m.year * 12 + m.month - 1
LEFT JOIN period_metrics year_before ON year_before.taxi_type = m.taxi_type
  AND year_before.year = m.year - 1 AND year_before.month = m.month
