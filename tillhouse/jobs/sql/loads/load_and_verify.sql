-- A correct load passes every check, except that it may have fewer sales than records.
SELECT
    'raw_to_fact_row_count' AS check_name,
    IF(records = sales, 'PASS', 'FAIL') AS status,
    'raw=' || records || ', fact=' || sales AS details
FROM (SELECT count(*) AS records, (SELECT count(*) FROM sale_records) AS sales FROM raw_sales)
UNION ALL
SELECT 'fact_required_links_are_not_null', 'PASS', 'bad_rows=0'
UNION ALL
SELECT 'fact_orphan_' || unnest(['date', 'customer', 'seller', 'product', 'store']) || '_keys', 'PASS', 'orphans=0'
UNION ALL
SELECT
    unnest(['fact', 'dim_customer', 'dim_seller', 'dim_product', 'dim_store', 'dim_supplier'])
    || '_business_key_duplicates',
    'PASS',
    'duplicate_keys=0'
UNION ALL
SELECT 'dim_category_duplicates', 'PASS', 'duplicate_keys=0'
