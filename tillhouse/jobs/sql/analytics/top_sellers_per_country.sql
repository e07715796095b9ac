WITH totals AS (
    SELECT
        store_country,
        translate(trim(seller_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS seller,
        count(*) AS sales_count,
        sum(amount)::DECIMAL(22, 2) AS total
    FROM wide_facts
    WHERE store_country <> '' AND seller <> ''
    GROUP BY ALL
)
SELECT
    store_country,
    seller AS seller_email,
    (rank() OVER (country ORDER BY total DESC))::INTEGER AS revenue_rank,
    sales_count,
    total AS total_sales_amount,
    total::DOUBLE / nullif(sum(total) OVER country, 0)::DOUBLE AS revenue_share
FROM totals
WINDOW country AS (PARTITION BY store_country)
QUALIFY revenue_rank <= 3
