SELECT
    dense_rank() OVER (ORDER BY store_natural_key) AS store_key,
    store_natural_key,
    store_name,
    COLUMNS('^store_(location|city|state|country|phone|email)') AS '\1'
FROM typed_records
QUALIFY raw_row_id = min(raw_row_id) OVER (PARTITION BY store_natural_key)
