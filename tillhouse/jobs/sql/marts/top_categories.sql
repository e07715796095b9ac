SELECT *
FROM category_totals
ORDER BY total_sales_amount DESC NULLS FIRST, product_category NULLS LAST, pet_category NULLS LAST
LIMIT 10
