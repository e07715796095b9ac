SELECT
    make_timestamp(epoch_us(imported_at))::DATE AS import_date,
    count(*) AS record_count,
    count(DISTINCT source_file) AS file_count,
    count(*) FILTER (invalid <> []) AS invalid_records,
    count(*) FILTER ([name FOR name IN blank IF name = 'id' OR name LIKE 'sale%'] <> []) AS incomplete_records,
    IF(invalid_records + incomplete_records = 0, 'PASS', 'FAIL') AS status
FROM typed_records
GROUP BY import_date
