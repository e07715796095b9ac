-- The job hands out the same keys to inserted sales, but in any order.
WITH target AS (
    SELECT sale_key, source_file, source_sale_id, date_key, sale_quantity, unit_price, sale_total_amount
    FROM prior_fact_sales
    WHERE source_file IS NOT NULL AND source_sale_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_file, source_sale_id ORDER BY sale_key) = 1
),
incoming AS (
    SELECT source_file, id AS source_sale_id, date_key, sale_quantity, product_price, sale_total_price
    FROM sale_records
)
SELECT *, 'kept' AS action FROM target ANTI JOIN incoming USING (source_file, source_sale_id)
UNION ALL
SELECT sale_key, incoming.*, 'updated' FROM target JOIN incoming USING (source_file, source_sale_id)
UNION ALL
SELECT
    (SELECT coalesce(max(sale_key), 0) FROM prior_fact_sales)
    + row_number() OVER (ORDER BY source_file, source_sale_id),
    *,
    'inserted'
FROM incoming
ANTI JOIN target USING (source_file, source_sale_id)
