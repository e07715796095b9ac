SELECT
    source_file,
    id AS source_sale_id,
    date_key,
    COLUMNS('^sale_(.*_id)') AS 'source_\1',
    store_natural_key,
    sale_quantity,
    product_price AS unit_price,
    sale_total_price AS sale_total_amount
FROM sale_records
