SELECT
    nullif(supplier_country, '') AS supplier_country,
    nullif(store_country, '') AS store_country,
    nullif(customer_country, '') AS customer_country,
    count(*) AS sales_count,
    sum(units)::BIGINT AS units_sold,
    sum(amount)::DECIMAL(22, 2) AS total_sales_amount,
    sum(units * coalesce(weight, 0)::DECIMAL(22, 2))::DECIMAL(38, 2) AS total_weight
FROM wide_facts
GROUP BY ALL
