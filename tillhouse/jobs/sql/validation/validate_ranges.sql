WITH measured AS (
    SELECT 'prior_dim_date' AS table_name, quarter, month, day, day_of_week FROM prior_dim_date
    UNION ALL BY NAME
    SELECT 'prior_dim_customer' AS table_name, age FROM prior_dim_customer
    UNION ALL BY NAME
    SELECT 'prior_dim_product' AS table_name, price, stock_quantity, weight, rating, reviews FROM prior_dim_product
    UNION ALL BY NAME
    SELECT 'prior_fact_sales' AS table_name, sale_quantity, unit_price, sale_total_amount FROM prior_fact_sales
),
-- The other columns must be at least 0.
closed_ranges (column_name, low, high) AS (
    VALUES ('quarter', 1, 4), ('month', 1, 12), ('day', 1, 31), ('day_of_week', 1, 7), ('rating', 0, 5)
)
SELECT
    table_name,
    column_name,
    count(*) FILTER (number < coalesce(low, 0) OR number > high) AS violations,
    IF(violations = 0, 'PASS', 'FAIL') AS status
FROM (UNPIVOT measured ON COLUMNS(* EXCLUDE (table_name))::DECIMAL(12, 2) INTO NAME column_name VALUE number)
LEFT JOIN closed_ranges USING (column_name)
GROUP BY table_name, column_name
