-- Every stored fact with what its keys lead to. "units" and "amount" are its measures with null read as 0.
SELECT
    fact.*,
    coalesce(sale_quantity, 0) AS units,
    coalesce(sale_total_amount, 0) AS amount,
    full_date,
    person.email AS customer_email,
    nullif(translate(trim(person.email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS buyer,
    person.country AS customer_country,
    seller.email AS seller_email,
    store_name,
    store.country AS store_country,
    product.* EXCLUDE (product_key, source_file),
    kinds.category_name AS product_category,
    pets.category_name AS pet_category,
    kinds.product_category_key IS NOT NULL AND pets.pet_category_key IS NOT NULL AS finds_categories,
    supplier_name,
    maker.country AS supplier_country
FROM prior_fact_sales AS fact
LEFT JOIN prior_dim_date USING (date_key)
LEFT JOIN prior_dim_customer AS person USING (customer_key)
LEFT JOIN prior_dim_seller AS seller USING (seller_key)
LEFT JOIN prior_dim_store AS store USING (store_key)
LEFT JOIN prior_dim_product AS product USING (product_key)
LEFT JOIN prior_dim_product_category AS kinds USING (product_category_key)
LEFT JOIN prior_dim_pet_category AS pets USING (pet_category_key)
LEFT JOIN prior_dim_supplier AS maker USING (supplier_key)
