SELECT
    dense_rank() OVER (ORDER BY source_file, sale_seller_id) AS seller_key,
    source_file,
    sale_seller_id AS source_seller_id,
    COLUMNS('^seller_(.*)') AS '\1'
FROM typed_records
WHERE sale_seller_id IS NOT NULL
QUALIFY raw_row_id = min(raw_row_id) OVER (PARTITION BY source_file, sale_seller_id)
