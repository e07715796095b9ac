SELECT
    dense_rank() OVER (ORDER BY source_file, sale_customer_id) AS customer_key,
    source_file,
    sale_customer_id AS source_customer_id,
    COLUMNS('^customer_(.*)') AS '\1'
FROM typed_records
WHERE sale_customer_id IS NOT NULL
QUALIFY raw_row_id = min(raw_row_id) OVER (PARTITION BY source_file, sale_customer_id)
