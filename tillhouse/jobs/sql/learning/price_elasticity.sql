SELECT
    product_category,
    count(*) AS sales_count,
    IF(var_pop(x) < 1e-12, NULL, covar_pop(y, x) / var_pop(x)) AS elasticity,
    avg(y) - elasticity * avg(x) AS intercept
FROM (
    SELECT DISTINCT sale_key, product_category, ln(unit_price::DOUBLE / price::DOUBLE) AS x, ln(sale_quantity) AS y
    FROM wide_facts
    WHERE product_category IS NOT NULL AND sale_quantity > 0 AND unit_price > 0 AND price > 0
)
GROUP BY product_category
