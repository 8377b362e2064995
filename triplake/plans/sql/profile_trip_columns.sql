WITH cells AS (
  SELECT source_file,
    unnest(['passenger_count', 'trip_distance', 'fare_amount', 'total_amount']) AS column_name,
    unnest([passenger_count, trip_distance, fare_amount, total_amount]) AS value
  FROM delivered
)
SELECT source_file, column_name, count(*) AS raw_rows,
  count(*) FILTER (value IS NULL) AS null_count, count(*) FILTER (isnan(value)) AS nan_count,
  count(*) FILTER (value = 0) AS zero_count, count(*) FILTER (value < 0) AS negative_count,
  count(DISTINCT value) FILTER (NOT isnan(value)) AS distinct_values,
  min(value) FILTER (NOT isnan(value)) AS min_value, max(value) FILTER (NOT isnan(value)) AS max_value
FROM cells GROUP BY ALL
