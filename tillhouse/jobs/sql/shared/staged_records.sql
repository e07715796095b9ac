-- The records of the well-formed sales files, unquoted.
SELECT
    row_number() OVER (ORDER BY file_name, record_no) AS raw_row_id,
    file_name AS source_file,
    record_no::INTEGER AS source_row_number,
    texts[1] AS id,
    texts[2] AS customer_first_name,
    texts[3] AS customer_last_name,
    nullif(texts[4], '') AS customer_age,
    texts[5] AS customer_email,
    texts[6] AS customer_country,
    texts[7] AS customer_postal_code,
    texts[8] AS customer_pet_type,
    texts[9] AS customer_pet_name,
    texts[10] AS customer_pet_breed,
    texts[11] AS seller_first_name,
    texts[12] AS seller_last_name,
    texts[13] AS seller_email,
    texts[14] AS seller_country,
    texts[15] AS seller_postal_code,
    texts[16] AS product_name,
    texts[17] AS product_category,
    nullif(texts[18], '') AS product_price,
    nullif(texts[19], '') AS product_quantity,
    texts[20] AS sale_date,
    nullif(texts[21], '') AS sale_customer_id,
    nullif(texts[22], '') AS sale_seller_id,
    nullif(texts[23], '') AS sale_product_id,
    nullif(texts[24], '') AS sale_quantity,
    nullif(texts[25], '') AS sale_total_price,
    texts[26] AS store_name,
    texts[27] AS store_location,
    texts[28] AS store_city,
    texts[29] AS store_state,
    texts[30] AS store_country,
    texts[31] AS store_phone,
    texts[32] AS store_email,
    texts[33] AS pet_category,
    nullif(texts[34], '') AS product_weight,
    texts[35] AS product_color,
    texts[36] AS product_size,
    texts[37] AS product_brand,
    texts[38] AS product_material,
    texts[39] AS product_description,
    nullif(texts[40], '') AS product_rating,
    nullif(texts[41], '') AS product_reviews,
    texts[42] AS product_release_date,
    texts[43] AS product_expiry_date,
    texts[44] AS supplier_name,
    texts[45] AS supplier_contact,
    texts[46] AS supplier_email,
    texts[47] AS supplier_phone,
    texts[48] AS supplier_address,
    texts[49] AS supplier_city,
    texts[50] AS supplier_country
FROM (
    SELECT *, [IF(field LIKE '"%', replace(field[2:-2], '""', '"'), nullif(field, '')) FOR field IN fields] AS texts
    FROM landing_records
    JOIN landing_files USING (file_name)
    WHERE well_formed AND record_no > 0
)
