SELECT
    year,
    month,
    count(*) AS sales_count,
    sum(sale_quantity)::BIGINT AS units_sold,
    sum(sale_total_amount)::DECIMAL(22, 2) AS total_sales_amount
FROM prior_fact_sales
JOIN prior_dim_date USING (date_key)
GROUP BY ALL
ORDER BY year NULLS LAST, month NULLS LAST
