SELECT
    store_key,
    full_date,
    count(*) AS sales_count,
    sum(amount)::DECIMAL(22, 2) AS total_sales_amount,
    (sum(sum(amount)) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING))::DECIMAL(22, 2) AS trailing_amount,
    (full_date - lag(full_date) OVER by_day)::INTEGER AS days_since_previous
FROM wide_facts
WHERE store_key IS NOT NULL AND full_date IS NOT NULL
GROUP BY store_key, full_date
WINDOW by_day AS (PARTITION BY store_key ORDER BY full_date)
