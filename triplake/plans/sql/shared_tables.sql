-- Common table expressions that every statement in this folder may use.
delivered AS (
  SELECT *, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
    'tpep' AS layout
  FROM trips_tpep
  UNION ALL BY NAME
  SELECT *, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
    'lpep' AS layout
  FROM trips_lpep
  UNION ALL BY NAME
  SELECT *, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
    'dual' AS layout
  FROM trips_dual
),
raw_trips AS (
  SELECT *,
    CASE WHEN contains(lower(source_file), 'yellow') THEN 'yellow'
         WHEN contains(lower(source_file), 'green') THEN 'green'
         ELSE 'unknown' END AS taxi_type,
    TRY_CAST(regexp_extract(source_file, '([0-9]{4})-([0-9]{2})', 1) AS INTEGER) AS file_year,
    TRY_CAST(regexp_extract(source_file, '([0-9]{4})-([0-9]{2})', 2) AS INTEGER) AS file_month,
    year(pickup_datetime)::INTEGER AS year,
    month(pickup_datetime)::INTEGER AS month,
    hour(pickup_datetime)::INTEGER AS pickup_hour,
    date_trunc('second', pickup_datetime) AS pickup_second,
    date_trunc('second', dropoff_datetime) AS dropoff_second,
    date_diff('second', pickup_second, dropoff_second) AS seconds,
    seconds / 60 AS trip_duration,
    passenger_count IS NULL OR isnan(passenger_count) AS defaulted,
    CASE WHEN defaulted THEN 1 ELSE passenger_count END AS party_size,
    CASE WHEN file_year IS NULL THEN 'file_name'
         WHEN (year = file_year AND month = file_month) IS NOT TRUE THEN 'period'
         WHEN (seconds > 0) IS NOT TRUE THEN 'duration'
         WHEN (trip_distance > 0 AND trip_distance < 100) IS NOT TRUE THEN 'distance'
         WHEN (fare_amount > 0) IS NOT TRUE THEN 'fare'
         WHEN (total_amount > 0) IS NOT TRUE THEN 'total' END AS reason
  FROM delivered
),
clean_trips AS (
  SELECT * FROM raw_trips WHERE reason IS NULL
),
routed_trips AS (
  SELECT * FROM clean_trips WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
),
period_metrics AS (
  SELECT year, month, taxi_type, count(*) AS total_trips, avg(trip_distance) AS avg_distance,
    avg(fare_amount) AS avg_fare, sum(total_amount) AS total_revenue,
    max(trip_distance) AS max_distance, min(trip_distance) AS min_distance
  FROM clean_trips GROUP BY ALL
),
file_metrics AS (
  SELECT source_file, count(*) AS total_trips, avg(trip_distance) AS avg_distance,
    avg(fare_amount) AS avg_fare, sum(total_amount) AS total_revenue,
    max(trip_distance) AS max_distance, min(trip_distance) AS min_distance
  FROM clean_trips GROUP BY ALL
),
ranked_metrics AS (
  SELECT *, row_number() OVER (
    PARTITION BY year, month, taxi_type ORDER BY written_at DESC, object_key DESC
  )::INTEGER AS row_rank
  FROM stored_metrics
),
newest_metrics AS (
  SELECT * FROM ranked_metrics WHERE row_rank = 1
),
selectable AS (
  SELECT y::INTEGER AS year, m::INTEGER AS month, taxi_type
  FROM range(2015, 2026) years(y), range(1, 13) months(m), (VALUES ('yellow'), ('green')) t(taxi_type)
),
period_keys AS (
  SELECT *,
    taxi_type || '_tripdata_' || year || '-' || printf('%02d', month) || '.parquet' AS file_name,
    'output/taxis/year=' || year || '/month=' || month || '/taxi_type=' || taxi_type || '/'
      AS output_prefix
  FROM (SELECT year, month, taxi_type FROM stat_requests UNION SELECT * FROM selectable)
),
period_state AS (
  SELECT k.*, 'archive/taxis/' || k.file_name AS archive_key, 'raw/taxis/' || k.file_name AS raw_key,
    's3a://lake.example/' || k.output_prefix AS output_path,
    EXISTS (FROM archive_files a WHERE a.file_name = k.file_name) AS archive_exists,
    EXISTS (FROM output_files o WHERE starts_with(o.object_key, k.output_prefix)) AS output_exists
  FROM period_keys k
),
request_state AS (
  SELECT r.request_id, r.requested_at, r.viewer_id, s.*,
    CASE WHEN output_exists THEN 'ready'
         WHEN archive_exists THEN 'processing_triggered'
         ELSE 'not_found' END AS status
  FROM stat_requests r JOIN period_state s
    ON (r.year, r.month, r.taxi_type) IS NOT DISTINCT FROM (s.year, s.month, s.taxi_type)
),
parsed_messages AS (
  SELECT message_key, enqueued_at, CASE WHEN json_valid(body) THEN body END::JSON AS document
  FROM queue_messages WHERE ends_with(message_key, '.json')
),
routed_messages AS (
  SELECT message_key, enqueued_at,
    CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
         WHEN coalesce((document -> '$.input_path')::VARCHAR, 'null')
           IN ('null', 'false', '0', '0.0', '""', '[]', '{}') THEN 'skipped'
         WHEN json_type(document, '$.input_path') = 'VARCHAR' THEN 'runnable'
         ELSE 'malformed' END AS route,
    CASE WHEN route = 'runnable' THEN document ->> '$.input_path' END AS input_path,
    split_part(input_path, '/', -1) AS source_file
  FROM parsed_messages
),
created_files AS (
  SELECT DISTINCT event_id, event_time, object_key, 's3a://lake.example/' || object_key AS input_path
  FROM raw_arrivals
  WHERE starts_with(event_name, 'ObjectCreated') AND starts_with(object_key, 'raw/taxis/')
    AND NOT ends_with(object_key, '/')
),
archive_columns AS (
  SELECT file_name, coalesce([c.column_name FOR c IN file_columns], []) AS names,
    CASE WHEN list_contains(names, 'tpep_pickup_datetime') THEN 'tpep_pickup_datetime'
         WHEN list_contains(names, 'lpep_pickup_datetime') THEN 'lpep_pickup_datetime'
    END AS pickup_source,
    CASE WHEN list_contains(names, 'tpep_dropoff_datetime') THEN 'tpep_dropoff_datetime'
         WHEN list_contains(names, 'lpep_dropoff_datetime') THEN 'lpep_dropoff_datetime'
    END AS dropoff_source
  FROM archive_files
),
archive_checks AS (
  SELECT *, [name FOR name IN [
    if(pickup_source IS NULL, 'pickup_datetime', NULL),
    if(dropoff_source IS NULL, 'dropoff_datetime', NULL),
    if(list_contains(names, 'trip_distance'), NULL, 'trip_distance'),
    if(list_contains(names, 'fare_amount'), NULL, 'fare_amount'),
    if(list_contains(names, 'total_amount'), NULL, 'total_amount')
  ] IF name IS NOT NULL] AS missing_columns
  FROM archive_columns
),
archive_periods AS (
  SELECT file_name, modified_at,
    TRY_CAST(regexp_extract(file_name, '([0-9]{4})-([0-9]{2})', 1) AS INTEGER) AS year,
    TRY_CAST(regexp_extract(file_name, '([0-9]{4})-([0-9]{2})', 2) AS INTEGER) AS month,
    CASE WHEN contains(lower(file_name), 'yellow') THEN 'yellow'
         WHEN contains(lower(file_name), 'green') THEN 'green'
         ELSE 'unknown' END AS taxi_type
  FROM archive_files
),
trip_files AS (
  SELECT size_bytes, part.t AS taxi_type, TRY_CAST(part.y AS INTEGER) AS year,
    TRY_CAST(part.m AS INTEGER) AS month, part.name
  FROM (
    SELECT size_bytes, regexp_extract(
      object_key,
      '^processed/taxis/taxi_type=([^/]*)/year=(0|[1-9][0-9]*)/month=(0|[1-9][0-9]*)/(.*)$',
      ['t', 'y', 'm', 'name']
    ) AS part
    FROM processed_files
  )
  WHERE ends_with(part.name, '.parquet')
)
