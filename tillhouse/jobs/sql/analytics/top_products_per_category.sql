SELECT
    product_category,
    pet_category,
    (row_number() OVER by_revenue)::INTEGER AS revenue_rank,
    product_name,
    count(*) AS sales_count,
    sum(units)::BIGINT AS units_sold,
    sum(amount)::DECIMAL(22, 2) AS total_sales_amount
FROM wide_facts
WHERE product_name <> '' AND product_category IS NOT NULL AND pet_category IS NOT NULL
GROUP BY product_category, pet_category, product_name
WINDOW by_revenue AS (PARTITION BY product_category, pet_category ORDER BY sum(amount) DESC, product_name)
QUALIFY revenue_rank <= 5
