WITH all_rows AS (
    SELECT table_name, key_value::VARCHAR AS "primary", business_key AS business FROM dimension_members
    UNION ALL
    SELECT 'prior_fact_sales', sale_key::VARCHAR, source_sale_id || '@' || source_file FROM prior_fact_sales
),
holders AS (
    SELECT table_name, key_kind, held, count(*) AS holding
    FROM (UNPIVOT all_rows ON "primary", business INTO NAME key_kind VALUE held)
    GROUP BY ALL
)
SELECT
    table_name,
    key_kind,
    count(*) FILTER (holding > 1) AS duplicate_keys,
    sum(holding - 1)::BIGINT AS surplus_rows,
    IF(duplicate_keys = 0, 'PASS', 'FAIL') AS status
FROM holders
GROUP BY table_name, key_kind
