-- Every reference with the sales behind it. A product that is missing has three null references.
WITH uses AS (
    SELECT column_name, key_value, sold, sale_total_amount
    FROM (
        SELECT fact.*, product_category_key, pet_category_key, supplier_key, 1 AS sold
        FROM prior_fact_sales AS fact LEFT JOIN prior_dim_product USING (product_key)
    )
    UNPIVOT INCLUDE NULLS (key_value FOR column_name IN (
        date_key, customer_key, seller_key, product_key, store_key, product_category_key, pet_category_key, supplier_key
    ))
    UNION ALL
    SELECT column_name, key_value, 0, NULL FROM fact_links
), taken AS (
    SELECT column_name, key_value FROM uses UNION SELECT column_name, key_value FROM dimension_members
), free AS (
    SELECT column_name, max(key_value) AS catch_all
    FROM (
        SELECT column_name, unnest([-1, key_value - 1]) AS key_value FROM taken EXCEPT FROM taken
    )
    WHERE key_value < 0 GROUP BY column_name
)
SELECT
    'prior_dim_' || column_name[:-5] AS table_name,
    key_value AS missing_key,
    coalesce(key_value, catch_all) AS member_key,
    CASE WHEN column_name = 'date_key' AND key_value BETWEEN 10101 AND 99991231
        THEN try_strptime(printf('%08d', key_value), '%Y%m%d')::DATE END AS full_date,
    sum(sold)::BIGINT AS sales_count,
    coalesce(sum(sale_total_amount), 0)::DECIMAL(22, 2) AS total_sales_amount
FROM uses
ANTI JOIN dimension_members USING (column_name, key_value)
JOIN free USING (column_name)
GROUP BY column_name, key_value, catch_all
