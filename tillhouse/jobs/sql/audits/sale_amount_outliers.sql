WITH sales AS (
    SELECT DISTINCT sale_key, product_name, sale_total_amount
    FROM wide_facts
    WHERE sale_total_amount > 0 AND product_name <> ''
),
medians AS (
    SELECT product_name, list_sort(list(sale_total_amount))[(count(*) + 1) // 2] AS median_amount
    FROM sales
    GROUP BY product_name
)
SELECT * FROM sales JOIN medians USING (product_name) WHERE sale_total_amount > 20 * median_amount
