SELECT * FROM category_totals ORDER BY product_category NULLS LAST, pet_category NULLS LAST
