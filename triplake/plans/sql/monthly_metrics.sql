SELECT * FROM period_metrics
