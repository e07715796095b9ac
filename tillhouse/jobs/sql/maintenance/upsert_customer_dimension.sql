WITH incoming AS (
    SELECT source_file, sale_customer_id::BIGINT AS source_customer_id, COLUMNS('^customer_(.*)') AS '\1'
    FROM typed_records
    WHERE sale_customer_id IS NOT NULL
    QUALIFY raw_row_id = min(raw_row_id) OVER (PARTITION BY source_file, sale_customer_id)
),
changed AS (
    SELECT customer_key, incoming.* FROM prior_dim_customer JOIN incoming USING (source_file, source_customer_id)
    EXCEPT
    SELECT * FROM prior_dim_customer
)
SELECT *, 'kept' AS action FROM prior_dim_customer ANTI JOIN changed USING (customer_key)
UNION ALL
SELECT *, 'updated' FROM changed
UNION ALL
SELECT
    (SELECT coalesce(max(customer_key), 0) FROM prior_dim_customer)
    + row_number() OVER (ORDER BY source_file, source_customer_id),
    *,
    'inserted'
FROM incoming
ANTI JOIN prior_dim_customer USING (source_file, source_customer_id)
