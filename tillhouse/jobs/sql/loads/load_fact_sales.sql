-- The job hands out the same sale keys, but in any order.
WITH places AS (
    SELECT
        raw_row_id,
        dense_rank() OVER (ORDER BY sale_customer_id IS NULL, source_file, sale_customer_id) AS customer_key,
        dense_rank() OVER (ORDER BY sale_seller_id IS NULL, source_file, sale_seller_id) AS seller_key,
        dense_rank() OVER (ORDER BY store_natural_key) AS store_key
    FROM typed_records
),
products AS (
    SELECT source_file, sale_product_id, row_number() OVER (ORDER BY source_file, sale_product_id) AS product_key
    FROM defining_records
)
SELECT
    row_number() OVER (ORDER BY source_file, id) AS sale_key,
    source_file,
    id AS source_sale_id,
    date_key,
    customer_key,
    seller_key,
    product_key,
    store_key,
    sale_quantity,
    product_price AS unit_price,
    sale_total_price AS sale_total_amount
FROM sale_records
JOIN places USING (raw_row_id)
JOIN products USING (source_file, sale_product_id)
