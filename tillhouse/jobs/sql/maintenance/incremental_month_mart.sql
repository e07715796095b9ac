WITH entries AS (
    SELECT
        full_date,
        units,
        amount,
        true AS was_stored,
        NOT EXISTS (SELECT 1 FROM raw_sales WHERE raw_sales.source_file = wide_facts.source_file) AS stands
    FROM wide_facts
    WHERE full_date IS NOT NULL
    UNION ALL
    SELECT sale_date, sale_quantity, sale_total_price, false, true FROM sale_records
)
SELECT
    year(full_date)::SMALLINT AS year,
    month(full_date)::SMALLINT AS month,
    count(*) FILTER (stands) AS sales_count,
    (sum(units) FILTER (stands))::BIGINT AS units_sold,
    (sum(amount) FILTER (stands))::DECIMAL(22, 2) AS total_sales_amount,
    count(*) FILTER (was_stored) AS sales_count_before
FROM entries
GROUP BY ALL
HAVING bool_or(stands)
