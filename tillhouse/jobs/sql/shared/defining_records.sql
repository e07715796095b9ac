-- The record that defines each product.
SELECT *
FROM typed_records
WHERE categorised AND sale_product_id IS NOT NULL
QUALIFY raw_row_id = min(raw_row_id) OVER (PARTITION BY source_file, sale_product_id)
