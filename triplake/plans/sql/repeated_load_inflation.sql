WITH named AS (
  SELECT source_file, count(*) AS loads FROM routed_messages GROUP BY ALL
), files AS (
  SELECT source_file, count(*) FILTER (reason IS NULL) AS clean_trips FROM raw_trips GROUP BY ALL
)
SELECT source_file, loads, clean_trips, loads * clean_trips AS appended_trips,
  (loads - 1) * clean_trips AS surplus_trips
FROM named JOIN files USING (source_file)
