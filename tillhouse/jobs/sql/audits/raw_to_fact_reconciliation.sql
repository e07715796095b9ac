SELECT
    source_file,
    count(*) AS raw_rows,
    count(sold) AS fact_rows,
    coalesce(sum(sale_total_price), 0)::DECIMAL(22, 2) AS raw_amount,
    coalesce(sum(sold), 0)::DECIMAL(22, 2) AS fact_amount,
    IF(raw_rows = fact_rows, 'PASS', 'FAIL') AS status
FROM typed_records
LEFT JOIN (SELECT raw_row_id, sale_total_price AS sold FROM sale_records) USING (raw_row_id)
GROUP BY source_file
