SELECT source_file, count(*) AS raw_rows, count(reason) AS rejected_rows,
  rejected_rows / raw_rows AS rejected_share,
  if(rejected_rows = raw_rows, 'all_rejected', 'high_loss') AS alert_level
FROM raw_trips GROUP BY source_file HAVING rejected_rows * 5 > raw_rows
