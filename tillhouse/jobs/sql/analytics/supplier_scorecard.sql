SELECT
    supplier_key,
    supplier_name,
    coalesce(products, 0) AS product_count,
    mean_rating,
    coalesce(sales, 0) AS sales_count,
    coalesce(revenue, 0)::DECIMAL(22, 2) AS total_sales_amount,
    coalesce(expired, 0) AS expired_sales
FROM prior_dim_supplier
LEFT JOIN (
    SELECT supplier_key, count(*) AS products, sum(rated)::DOUBLE / count(rated) AS mean_rating
    FROM (SELECT supplier_key, IF(rating BETWEEN 0 AND 5, rating, NULL) AS rated FROM prior_dim_product)
    GROUP BY supplier_key
) USING (supplier_key)
LEFT JOIN (
    SELECT supplier_key, count(*) AS sales, sum(amount) AS revenue, count(*) FILTER (full_date > expiry_date) AS expired
    FROM wide_facts
    GROUP BY supplier_key
) USING (supplier_key)
