WITH seen AS (
    SELECT
        source_file,
        source_customer_id,
        column_name,
        nullif(text, '') AS held,
        first_value(held) OVER (
            PARTITION BY source_file, source_customer_id, column_name ORDER BY raw_row_id
        ) AS kept_value
    FROM raw_values
    JOIN (SELECT raw_row_id, sale_customer_id AS source_customer_id FROM typed_records) USING (raw_row_id)
    WHERE starts_with(column_name, 'customer_') AND source_customer_id IS NOT NULL
)
SELECT
    source_file,
    source_customer_id,
    column_name,
    kept_value,
    count(DISTINCT coalesce(held, '')) AS distinct_values,
    count(*) FILTER (held IS DISTINCT FROM kept_value) AS differing_records
FROM seen
GROUP BY ALL
HAVING distinct_values > 1
