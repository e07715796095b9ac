-- One row per fact or product and foreign key.
SELECT 'prior_fact_sales' AS child, sale_key AS child_key, column_name, key_value
FROM prior_fact_sales
UNPIVOT INCLUDE NULLS (key_value FOR column_name IN (date_key, customer_key, seller_key, product_key, store_key))
UNION ALL
SELECT 'prior_dim_product', product_key, column_name, key_value
FROM prior_dim_product
UNPIVOT INCLUDE NULLS (key_value FOR column_name IN (product_category_key, pet_category_key, supplier_key))
