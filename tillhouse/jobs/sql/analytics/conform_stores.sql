WITH RECURSIVE folded AS (
    SELECT
        store_key,
        nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS digits,
        nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS mailbox
    FROM prior_dim_store
),
links (here, there) AS (
    SELECT a.store_key, b.store_key FROM folded AS a JOIN folded AS b USING (digits)
    UNION
    SELECT a.store_key, b.store_key FROM folded AS a JOIN folded AS b USING (mailbox)
),
reached (store_key, here) AS (
    SELECT store_key, store_key FROM folded
    UNION
    SELECT store_key, there FROM reached JOIN links USING (here)
),
members AS (
    SELECT store_key, store_name, count(sale_key) AS sales, coalesce(sum(sale_total_amount), 0) AS revenue
    FROM prior_dim_store
    LEFT JOIN prior_fact_sales USING (store_key)
    GROUP BY ALL
)
SELECT
    master_store_key,
    first(store_name ORDER BY sales DESC, store_key) AS store_name,
    count(*) AS member_count,
    sum(sales)::BIGINT AS sales_count,
    sum(revenue)::DECIMAL(22, 2) AS total_sales_amount
FROM members
JOIN (SELECT store_key, min(here) AS master_store_key FROM reached GROUP BY store_key) USING (store_key)
GROUP BY master_store_key
