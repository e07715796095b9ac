SELECT raw_row_id, source_file, source_row_number, records / ceil(records / 50) AS sample_weight
FROM (SELECT *, count(*) OVER (PARTITION BY source_file) AS records FROM raw_sales)
QUALIFY ceil(records / 50) >= row_number() OVER (
    PARTITION BY source_file ORDER BY md5(source_file || '|' || source_row_number), raw_row_id
)
