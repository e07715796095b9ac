-- The records that become sales.
SELECT *, strftime(sale_date, '%Y%m%d')::INTEGER AS date_key
FROM typed_records
SEMI JOIN defining_records USING (source_file, sale_product_id)
WHERE COLUMNS('^id$|^sale_') IS NOT NULL
QUALIFY raw_row_id = min(raw_row_id) OVER (PARTITION BY source_file, id)
