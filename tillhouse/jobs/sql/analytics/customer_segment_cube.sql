SELECT
    grouping(country, pet_type, age_decade)::INTEGER AS rolled_up,
    country,
    pet_type,
    age_decade,
    count(DISTINCT customer_key) AS customer_count,
    count(*) AS sales_count,
    coalesce(sum(sale_total_amount), 0)::DECIMAL(22, 2) AS total_sales_amount
FROM prior_fact_sales
JOIN (
    SELECT
        customer_key,
        nullif(country, '') AS country,
        nullif(pet_type, '') AS pet_type,
        IF(age >= 0, age // 10 * 10, NULL) AS age_decade
    FROM prior_dim_customer
) USING (customer_key)
GROUP BY CUBE (country, pet_type, age_decade)
HAVING count(*) > 0
