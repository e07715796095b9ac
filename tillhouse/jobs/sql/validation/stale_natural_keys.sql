SELECT *
FROM (
    SELECT
        'prior_dim_store' AS table_name,
        store_key AS member_key,
        store_natural_key AS stored_key,
        md5(concat(store_name, '|', location, '|', city, '|', state, '|', country, '|', phone, '|', email))
            AS implied_key
    FROM prior_dim_store
    UNION ALL
    SELECT
        'prior_dim_supplier',
        supplier_key,
        supplier_natural_key,
        md5(concat(supplier_name, '|', contact_name, '|', email, '|', phone, '|', address, '|', city, '|', country))
    FROM prior_dim_supplier
)
WHERE stored_key IS DISTINCT FROM implied_key
