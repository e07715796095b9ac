SELECT
    nullif(sale.product_category, '') AS own_product_category,
    nullif(sale.pet_category, '') AS own_pet_category,
    product.product_category,
    product.pet_category,
    count(*) AS sales_count,
    sum(sale.sale_total_price)::DECIMAL(22, 2) AS total_sales_amount
FROM sale_records AS sale
JOIN defining_records AS product USING (source_file, sale_product_id)
WHERE sale.product_category IS DISTINCT FROM product.product_category
    OR sale.pet_category IS DISTINCT FROM product.pet_category
GROUP BY ALL
