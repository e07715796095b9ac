-- Every member of every dimension, with its business key as one text that is null if any part is.
SELECT 'prior_dim_' || entity AS table_name, entity || '_key' AS column_name, key_value, business_key
FROM (
    SELECT 'date', date_key, full_date::VARCHAR FROM prior_dim_date
    UNION ALL SELECT 'customer', customer_key, source_customer_id || '@' || source_file FROM prior_dim_customer
    UNION ALL SELECT 'seller', seller_key, source_seller_id || '@' || source_file FROM prior_dim_seller
    UNION ALL SELECT 'product', product_key, source_product_id || '@' || source_file FROM prior_dim_product
    UNION ALL SELECT 'store', store_key, store_natural_key FROM prior_dim_store
    UNION ALL SELECT 'supplier', supplier_key, supplier_natural_key FROM prior_dim_supplier
    UNION ALL SELECT 'product_category', product_category_key, category_name FROM prior_dim_product_category
    UNION ALL SELECT 'pet_category', pet_category_key, category_name FROM prior_dim_pet_category
) AS listed (entity, key_value, business_key)
