WITH business_keys (owner, first_part, second_part) AS (
    SELECT 'fact_business_key', source_file, source_sale_id FROM prior_fact_sales
    UNION ALL SELECT 'dim_customer_business_key', source_file, source_customer_id FROM prior_dim_customer
    UNION ALL SELECT 'dim_seller_business_key', source_file, source_seller_id FROM prior_dim_seller
    UNION ALL SELECT 'dim_product_business_key', source_file, source_product_id FROM prior_dim_product
    UNION ALL SELECT 'dim_store_business_key', store_natural_key, 0 FROM prior_dim_store
    UNION ALL SELECT 'dim_supplier_business_key', supplier_natural_key, 0 FROM prior_dim_supplier
    UNION ALL SELECT 'dim_category', category_name, 1 FROM prior_dim_product_category
    UNION ALL SELECT 'dim_category', category_name, 2 FROM prior_dim_pet_category
),
findings (check_name) AS (
    SELECT owner || '_duplicates' FROM business_keys GROUP BY owner, first_part, second_part HAVING count(*) > 1
    UNION ALL
    SELECT 'fact_orphan_' || column_name || 's'
    FROM fact_links ANTI JOIN dimension_members USING (column_name, key_value)
    UNION ALL
    SELECT 'fact_required_links_are_not_null'
    FROM prior_fact_sales
    WHERE list_count([date_key, customer_key, seller_key, product_key, store_key]) < 5
),
checks (check_name, counted) AS (
    SELECT 'fact_required_links_are_not_null', 'bad_rows'
    UNION ALL
    SELECT 'fact_orphan_' || unnest(['date', 'customer', 'seller', 'product', 'store']) || '_keys', 'orphans'
    UNION ALL
    SELECT
        unnest(['fact', 'dim_customer', 'dim_seller', 'dim_product', 'dim_store', 'dim_supplier'])
        || '_business_key_duplicates',
        'duplicate_keys'
    UNION ALL
    SELECT 'dim_category_duplicates', 'duplicate_keys'
)
SELECT
    check_name,
    IF(count(findings.check_name) = 0, 'PASS', 'FAIL') AS status,
    counted || '=' || count(findings.check_name) AS details
FROM checks
LEFT JOIN findings USING (check_name)
GROUP BY check_name, counted
UNION ALL
SELECT 'raw_to_fact_row_count', IF(records = facts, 'PASS', 'FAIL'), 'raw=' || records || ', fact=' || facts
FROM (SELECT count(*) AS records, (SELECT count(*) FROM prior_fact_sales) AS facts FROM raw_sales)
ORDER BY check_name
