WITH daily AS (
    SELECT
        translate(trim(customer_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS buyer,
        sale_date,
        customer_country AS country,
        customer_postal_code AS postal_code
    FROM typed_records
    WHERE buyer <> '' AND sale_date IS NOT NULL AND country <> '' AND postal_code <> ''
    QUALIFY raw_row_id = min(raw_row_id) OVER (PARTITION BY buyer, sale_date)
),
runs AS (
    SELECT buyer, country, postal_code, min(sale_date) AS valid_from
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY buyer ORDER BY sale_date)
            - row_number() OVER (PARTITION BY buyer, country, postal_code ORDER BY sale_date) AS run
        FROM daily
    )
    GROUP BY buyer, country, postal_code, run
)
SELECT
    buyer,
    (row_number() OVER in_order)::INTEGER AS version,
    country,
    postal_code,
    valid_from,
    lead(valid_from) OVER in_order AS valid_to
FROM runs
WINDOW in_order AS (PARTITION BY buyer ORDER BY valid_from)
