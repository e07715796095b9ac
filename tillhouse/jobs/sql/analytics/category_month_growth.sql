WITH months AS (
    SELECT product_category, date_trunc('month', full_date) AS began, sum(amount)::DECIMAL(22, 2) AS total
    FROM wide_facts
    WHERE product_category IS NOT NULL AND full_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.product_category,
    year(this.began)::SMALLINT AS year,
    month(this.began)::SMALLINT AS month,
    this.total AS total_sales_amount,
    month_ago.total AS previous_month_amount,
    year_ago.total AS previous_year_amount,
    this.total::DOUBLE / nullif(year_ago.total, 0)::DOUBLE AS year_ratio,
    (
        SELECT sum(total)::DECIMAL(22, 2)
        FROM months
        WHERE product_category = this.product_category AND began BETWEEN date_trunc('year', this.began) AND this.began
    ) AS year_to_date_amount
FROM months AS this
LEFT JOIN months AS month_ago
    ON month_ago.product_category = this.product_category AND month_ago.began = this.began - INTERVAL 1 MONTH
LEFT JOIN months AS year_ago
    ON year_ago.product_category = this.product_category AND year_ago.began = this.began - INTERVAL 1 YEAR
