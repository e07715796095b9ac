SELECT
    raw_row_id,
    source_file,
    source_row_number,
    CASE
        WHEN list_has_any(blank, ['id', 'sale_customer_id', 'sale_seller_id', 'sale_product_id']) THEN 'blank_id'
        WHEN list_has_any(invalid, ['id', 'sale_customer_id', 'sale_seller_id', 'sale_product_id']) THEN 'invalid_id'
        WHEN NOT bool_or(categorised) OVER (PARTITION BY source_file, sale_product_id) THEN 'no_product'
        WHEN list_has_any(blank, ['sale_date', 'sale_quantity', 'sale_total_price']) THEN 'blank_value'
        WHEN list_has_any(invalid, ['sale_date', 'sale_quantity', 'sale_total_price']) THEN 'invalid_value'
        ELSE 'repeated_id'
    END AS reason
FROM typed_records
QUALIFY raw_row_id NOT IN (SELECT raw_row_id FROM sale_records)
