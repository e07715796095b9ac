SELECT
    'stopped' AS phase,
    count(*) AS sales_count,
    coalesce(sum(sale_quantity), 0)::BIGINT AS units_sold,
    coalesce(sum(sale_total_amount), 0)::DECIMAL(22, 2) AS total_sales_amount
FROM prior_fact_sales
UNION ALL
SELECT
    'resumed',
    count(*),
    coalesce(sum(sale_quantity), 0)::BIGINT,
    coalesce(sum(sale_total_price), 0)::DECIMAL(22, 2)
FROM sale_records
