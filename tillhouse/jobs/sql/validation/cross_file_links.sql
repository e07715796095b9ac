WITH followed (column_name, same_file) AS (
    SELECT 'customer_key', fact.source_file = member.source_file
    FROM prior_fact_sales AS fact JOIN prior_dim_customer AS member USING (customer_key)
    UNION ALL
    SELECT 'seller_key', fact.source_file = member.source_file
    FROM prior_fact_sales AS fact JOIN prior_dim_seller AS member USING (seller_key)
    UNION ALL
    SELECT 'product_key', fact.source_file = member.source_file
    FROM prior_fact_sales AS fact JOIN prior_dim_product AS member USING (product_key)
)
SELECT
    column_name,
    count(*) FILTER (same_file) AS same_file_sales,
    count(*) FILTER (NOT same_file) AS other_file_sales,
    IF(other_file_sales = 0, 'PASS', 'FAIL') AS status
FROM followed
GROUP BY column_name
