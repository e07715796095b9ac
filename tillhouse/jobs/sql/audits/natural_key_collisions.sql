WITH details AS (
    SELECT raw_row_id, 'store' AS entity, [*COLUMNS('^store_')] AS parts FROM raw_sales
    UNION ALL
    SELECT raw_row_id, 'supplier', [*COLUMNS('^supplier_')] FROM raw_sales
)
SELECT
    entity,
    md5(array_to_string(variant, '|')) AS natural_key,
    count(DISTINCT variant) AS variants,
    count(*) AS record_count,
    min(raw_row_id) AS first_raw_row_id
FROM (SELECT *, [coalesce(part, '') FOR part IN parts] AS variant FROM details)
GROUP BY ALL
HAVING variants > 1
