WITH held AS (
    SELECT *, source_sale_id AS id
    FROM prior_fact_sales
    WHERE source_file IN (SELECT source_file FROM raw_sales) AND source_sale_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_file, source_sale_id ORDER BY sale_key) = 1
),
compared AS (
    SELECT
        source_file,
        CASE
            WHEN sale_key IS NULL THEN 'new'
            WHEN raw_row_id IS NULL THEN 'missing'
            WHEN held.date_key = sale.date_key AND held.sale_quantity = sale.sale_quantity
                AND unit_price IS NOT DISTINCT FROM product_price AND sale_total_amount = sale_total_price
                THEN 'unchanged'
            ELSE 'changed'
        END AS outcome,
        coalesce(sale_total_price, 0) - coalesce(sale_total_amount, 0) AS difference
    FROM held
    FULL JOIN sale_records AS sale USING (source_file, id)
)
SELECT
    source_file,
    count(*) FILTER (outcome = 'new') AS new_sales,
    count(*) FILTER (outcome = 'changed') AS changed_sales,
    count(*) FILTER (outcome = 'unchanged') AS unchanged_sales,
    count(*) FILTER (outcome = 'missing') AS missing_sales,
    sum(difference)::DECIMAL(22, 2) AS amount_difference
FROM compared
GROUP BY source_file
