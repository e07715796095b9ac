-- Uses staged_records, which take the place of the raw table in a statement that names them.
SELECT
    IF(grouping(year) = 0, 'sales_by_month', 'sales_by_category') AS mart,
    year,
    month,
    product_category,
    pet_category,
    count(*) AS sales_count,
    sum(sale_quantity)::BIGINT AS units_sold,
    sum(sale_total_price)::DECIMAL(22, 2) AS total_sales_amount
FROM (
    SELECT
        year(sale.sale_date)::SMALLINT AS year,
        month(sale.sale_date)::SMALLINT AS month,
        product.product_category,
        product.pet_category,
        sale.sale_quantity,
        sale.sale_total_price
    FROM sale_records AS sale
    JOIN defining_records AS product USING (source_file, sale_product_id)
)
GROUP BY GROUPING SETS ((year, month), (product_category, pet_category))
