SELECT
    product_category,
    pet_category,
    count(*) AS sales_count,
    sum(sale_quantity)::BIGINT AS units_sold,
    sum(sale_total_amount)::DECIMAL(22, 2) AS total_sales_amount
FROM wide_facts
WHERE finds_categories
GROUP BY ALL
