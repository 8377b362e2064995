SELECT source_file, count(*) AS raw_rows FROM delivered GROUP BY ALL
