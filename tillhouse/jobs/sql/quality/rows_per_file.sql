SELECT source_file, count(*) AS rows_loaded FROM raw_sales GROUP BY ALL ORDER BY ALL
