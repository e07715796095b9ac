WITH blocking AS (
    SELECT 'dim_date' AS name, 'sale_date' IN unreadable AS blocks FROM typed_records
    UNION ALL
    SELECT 'dim_seller', 'sale_seller_id' IN unreadable FROM typed_records
    UNION ALL
    SELECT
        'dim_customer',
        list_has_any(unreadable, ['sale_customer_id', 'customer_age'])
        OR ('customer_age' IN invalid AND raw_row_id = min(raw_row_id) OVER member)
    FROM typed_records
    WHERE 'sale_customer_id' NOT IN blank
    WINDOW member AS (PARTITION BY source_file, sale_customer_id)
    UNION ALL
    SELECT
        'dim_product',
        unreadable::VARCHAR LIKE '%product%'
        OR (invalid::VARCHAR LIKE '%product%' AND raw_row_id = min(raw_row_id) OVER member)
    FROM typed_records
    WHERE 'sale_product_id' NOT IN blank AND categorised
    WINDOW member AS (PARTITION BY source_file, sale_product_id)
    UNION ALL
    SELECT
        'fact_sales',
        id IS NULL OR sale_date IS NULL OR sale_quantity IS NULL OR sale_total_price IS NULL
        OR 'product_price' IN invalid
        OR raw_row_id > min(raw_row_id) OVER (PARTITION BY source_file, id)
    FROM typed_records
    SEMI JOIN defining_records USING (source_file, sale_product_id)
    WHERE 'id' NOT IN blank AND sale_customer_id IS NOT NULL AND sale_seller_id IS NOT NULL
)
SELECT
    table_name,
    count(*) FILTER (blocks) AS blocking_records,
    IF(blocking_records = 0, 'PASS', 'FAIL') AS status
FROM unnest(['dim_date', 'dim_seller', 'dim_customer', 'dim_product', 'fact_sales']) AS gated (table_name)
LEFT JOIN blocking ON name = table_name
GROUP BY table_name
