-- A field comes back as it stands in the first record of the member that holds it.
WITH firsts AS (
    SELECT
        raw_row_id,
        min(raw_row_id) OVER (PARTITION BY source_file, sale_customer_id) AS customer,
        min(raw_row_id) OVER (PARTITION BY source_file, sale_seller_id) AS seller,
        min(raw_row_id) FILTER (categorised) OVER (PARTITION BY source_file, sale_product_id) AS product,
        min(raw_row_id) OVER (PARTITION BY store_natural_key) AS store,
        min(raw_row_id) OVER (PARTITION BY supplier_natural_key) AS supplier
    FROM typed_records
), readings AS MATERIALIZED (
    SELECT raw_row_id, column_name, coalesce(typed.invalid, false) AS invalid,
        IF(state = 'valid', coalesce(number::VARCHAR, calendar_day::VARCHAR), nullif(raw_values.text, '')) AS value
    FROM raw_values LEFT JOIN typed_values AS typed USING (raw_row_id, column_name)
), origins AS MATERIALIZED (
    SELECT readings.*, CASE
        WHEN column_name IN ('id', 'product_price') OR column_name LIKE 'sale%' THEN own.raw_row_id
        WHEN column_name LIKE 'customer%' THEN own.customer
        WHEN column_name LIKE 'seller%' THEN own.seller
        WHEN column_name LIKE 'store%' THEN own.store
        WHEN column_name LIKE 'supplier%' THEN defining.supplier
        ELSE own.product END AS origin
    FROM readings
    SEMI JOIN sale_records USING (raw_row_id)
    JOIN firsts AS own USING (raw_row_id)
    JOIN firsts AS defining ON defining.raw_row_id = own.product
), compared AS (
    SELECT origins.raw_row_id, origins.column_name, IF(origins.invalid, 'invalid', origins.value) AS given,
        IF(stored.invalid, NULL, stored.value) AS rebuilt
    FROM origins JOIN readings AS stored ON stored.raw_row_id = origin AND stored.column_name = origins.column_name
)
SELECT
    column_name,
    count(*) FILTER (given IS NOT DISTINCT FROM rebuilt) AS same_values,
    count(given) FILTER (rebuilt IS NULL) AS lost_values,
    count(rebuilt) FILTER (given IS NULL) AS filled_values,
    count(*) FILTER (given <> rebuilt) AS replaced_values,
    min(raw_row_id) FILTER (given IS DISTINCT FROM rebuilt) AS first_differing_row_id
FROM compared
GROUP BY column_name
