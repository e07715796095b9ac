SELECT
    ['day', 'month', 'quarter', 'year', 'total'][1 + bit_count(grouping(year, quarter, month, day))] AS grain,
    year,
    quarter,
    month,
    day,
    count(*) AS sales_count,
    coalesce(sum(sale_quantity), 0)::BIGINT AS units_sold,
    coalesce(sum(sale_total_amount), 0)::DECIMAL(22, 2) AS total_sales_amount
FROM prior_fact_sales
JOIN prior_dim_date USING (date_key)
GROUP BY ROLLUP (year, quarter, month, day)
