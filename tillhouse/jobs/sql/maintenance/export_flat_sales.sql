SELECT DISTINCT
    sale_key, full_date, customer_email, customer_country, seller_email, store_name, store_country,
    product_name, brand, product_category, pet_category, supplier_name, supplier_country,
    sale_quantity, unit_price, sale_total_amount
FROM wide_facts
