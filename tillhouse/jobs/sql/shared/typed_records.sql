-- The raw records with each typed field replaced by its valid value, and with both natural keys.
SELECT
    raw_sales.* REPLACE (
        numbers['id']::INTEGER AS id,
        numbers['customer_age']::INTEGER AS customer_age,
        numbers['product_price'] AS product_price,
        numbers['product_quantity']::INTEGER AS product_quantity,
        dates['sale_date'] AS sale_date,
        numbers['sale_customer_id']::INTEGER AS sale_customer_id,
        numbers['sale_seller_id']::INTEGER AS sale_seller_id,
        numbers['sale_product_id']::INTEGER AS sale_product_id,
        numbers['sale_quantity']::INTEGER AS sale_quantity,
        numbers['sale_total_price'] AS sale_total_price,
        numbers['product_weight']::DECIMAL(10, 2) AS product_weight,
        numbers['product_rating']::DECIMAL(3, 1) AS product_rating,
        numbers['product_reviews']::INTEGER AS product_reviews,
        dates['product_release_date'] AS product_release_date,
        dates['product_expiry_date'] AS product_expiry_date
    ),
    md5(concat(
        store_name, '|', store_location, '|', store_city, '|', store_state, '|', store_country, '|',
        store_phone, '|', store_email
    )) AS store_natural_key,
    md5(concat(
        supplier_name, '|', supplier_contact, '|', supplier_email, '|', supplier_phone, '|', supplier_address, '|',
        supplier_city, '|', supplier_country
    )) AS supplier_natural_key,
    coalesce(product_category <> '' AND pet_category <> '', false) AS categorised,
    blank,
    unreadable,
    invalid
FROM raw_sales
JOIN (
    SELECT
        raw_row_id,
        map_from_entries(list((column_name, IF(state = 'valid', number, NULL)))) AS numbers,
        map_from_entries(list((column_name, calendar_day))) AS dates,
        coalesce(list(column_name) FILTER (state = 'blank'), []) AS blank,
        coalesce(list(column_name) FILTER (state = 'unreadable'), []) AS unreadable,
        coalesce(list(column_name ORDER BY place) FILTER (typed_values.invalid), []) AS invalid
    FROM typed_values
    GROUP BY raw_row_id
) USING (raw_row_id)
