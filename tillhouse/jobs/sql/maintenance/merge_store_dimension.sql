SELECT *, 'kept' AS action FROM prior_dim_store
UNION ALL
SELECT
    (SELECT coalesce(max(store_key), 0) FROM prior_dim_store) + dense_rank() OVER (ORDER BY store_natural_key),
    store_natural_key,
    COLUMNS('^store_(name|location|city|state|country|phone|email)'),
    'inserted'
FROM typed_records
ANTI JOIN prior_dim_store USING (store_natural_key)
QUALIFY raw_row_id = min(raw_row_id) OVER (PARTITION BY store_natural_key)
