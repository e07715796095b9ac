WITH used AS (
    SELECT *, date_trunc('month', sale_date)::DATE AS sold_in FROM sale_records WHERE product_name <> ''
), months AS (
    SELECT product_name, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT product_name, min(sold_in) AS first_month, max(max(sold_in)) OVER () AS last_month FROM used GROUP BY 1)
), units AS (
    SELECT product_name, sold_in AS month_start, sum(sale_quantity) AS units FROM used GROUP BY ALL
), levels AS (
    SELECT product_name, sold_in AS month_start, product_quantity, sale_date
    FROM used WHERE product_quantity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_name, sold_in ORDER BY sale_date DESC, raw_row_id DESC) = 1
)
SELECT
    product_name,
    month_start,
    coalesce(units, 0)::BIGINT AS units_sold,
    product_quantity AS stock_quantity,
    sale_date AS stock_date,
    stock_quantity / nullif(avg(units_sold) OVER (PARTITION BY product_name ORDER BY month_start ROWS 2 PRECEDING), 0)
        AS months_of_cover
FROM months
LEFT JOIN units USING (product_name, month_start)
ASOF LEFT JOIN levels USING (product_name, month_start)
