WITH RECURSIVE folded AS (
    SELECT
        customer_key,
        nullif(translate(
            trim(COLUMNS(['email', 'first_name', 'last_name', 'postal_code']), ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ), '')
    FROM prior_dim_customer
),
links (here, there) AS (
    SELECT a.customer_key, b.customer_key FROM folded AS a JOIN folded AS b USING (email)
    UNION
    SELECT a.customer_key, b.customer_key FROM folded AS a JOIN folded AS b USING (first_name, last_name, postal_code)
),
reached (customer_key, here) AS (
    SELECT customer_key, customer_key FROM folded
    UNION
    SELECT customer_key, there FROM reached JOIN links USING (here)
)
SELECT customer_key, min(here) AS master_customer_key, count(*) AS group_size FROM reached GROUP BY customer_key
