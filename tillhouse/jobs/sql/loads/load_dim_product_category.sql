SELECT row_number() OVER (ORDER BY product_category) AS product_category_key, product_category AS category_name
FROM raw_sales
WHERE product_category <> ''
GROUP BY product_category
