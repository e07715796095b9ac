WITH totals AS (
    SELECT product_key, sum(amount)::DECIMAL(22, 2) AS total
    FROM wide_facts
    WHERE product_key IS NOT NULL
    GROUP BY product_key
    HAVING total > 0
)
SELECT
    product_key,
    total AS total_sales_amount,
    row_number() OVER ranking AS revenue_rank,
    (sum(total) OVER ranking)::DECIMAL(22, 2) AS cumulative_amount,
    CASE
        WHEN cumulative_amount - total < 0.80 * sum(total) OVER () THEN 'A'
        WHEN cumulative_amount - total < 0.95 * sum(total) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM totals
WINDOW ranking AS (ORDER BY total DESC, product_key)
