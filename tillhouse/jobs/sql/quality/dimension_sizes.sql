SELECT object_name, count(key_value) AS count
FROM (
    VALUES
        ('customers', 'customer_key'),
        ('sellers', 'seller_key'),
        ('products', 'product_key'),
        ('stores', 'store_key'),
        ('suppliers', 'supplier_key'),
        ('product_categories', 'product_category_key'),
        ('pet_categories', 'pet_category_key')
) AS objects (object_name, column_name)
LEFT JOIN dimension_members USING (column_name)
GROUP BY object_name
