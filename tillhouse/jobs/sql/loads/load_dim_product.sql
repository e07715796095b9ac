WITH places AS (
    SELECT
        raw_row_id,
        dense_rank() OVER (ORDER BY nullif(product_category, '') NULLS LAST) AS product_category_key,
        dense_rank() OVER (ORDER BY nullif(pet_category, '') NULLS LAST) AS pet_category_key,
        dense_rank() OVER (ORDER BY supplier_natural_key) AS supplier_key
    FROM typed_records
)
SELECT
    row_number() OVER (ORDER BY source_file, sale_product_id) AS product_key,
    source_file,
    sale_product_id AS source_product_id,
    product_name,
    places.* EXCLUDE (raw_row_id),
    product_price AS price,
    product_quantity AS stock_quantity,
    COLUMNS('^product_(weight|color|size|brand|material|description|rating|reviews|.*_date)') AS '\1'
FROM defining_records
JOIN places USING (raw_row_id)
