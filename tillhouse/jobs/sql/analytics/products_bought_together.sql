WITH contents AS (
    SELECT DISTINCT customer_key || '/' || store_key || '/' || date_key AS basket, product_name
    FROM wide_facts
    WHERE basket IS NOT NULL AND product_name <> ''
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_name) AS baskets FROM contents)
SELECT
    a.product_name AS product_a,
    b.product_name AS product_b,
    count(*) AS basket_count,
    count(*) * (SELECT count(DISTINCT basket) FROM contents) / (a.baskets * b.baskets) AS lift
FROM counted AS a
JOIN counted AS b ON a.basket = b.basket AND a.product_name < b.product_name
GROUP BY a.product_name, b.product_name, a.baskets, b.baskets
HAVING count(*) >= 2
