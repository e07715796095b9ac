WITH visits AS (
    SELECT buyer, full_date, date_trunc('month', min(full_date) OVER (PARTITION BY buyer))::DATE AS cohort_month
    FROM wide_facts
    WHERE buyer IS NOT NULL AND full_date IS NOT NULL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, full_date)::INTEGER AS months_since,
    count(DISTINCT buyer) AS active_buyers,
    cohort_size,
    active_buyers / cohort_size AS retention
FROM visits
JOIN (SELECT cohort_month, count(DISTINCT buyer) AS cohort_size FROM visits GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
