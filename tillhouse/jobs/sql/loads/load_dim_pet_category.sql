SELECT row_number() OVER (ORDER BY pet_category) AS pet_category_key, pet_category AS category_name
FROM raw_sales
WHERE pet_category <> ''
GROUP BY pet_category
