WITH people AS (
    SELECT 'prior_dim_customer' AS table_name, customer_key AS row_key, first_name, last_name, email, postal_code, pet_name,
        (
            SELECT max(full_date) FROM prior_fact_sales AS fact JOIN prior_dim_date USING (date_key)
            WHERE fact.customer_key = prior_dim_customer.customer_key
        ) AS last_day
    FROM prior_dim_customer
    UNION ALL
    SELECT 'raw_sales', raw_row_id, customer_first_name, customer_last_name, customer_email, customer_postal_code,
        customer_pet_name, sale_date
    FROM typed_records
), judged AS (
    SELECT *, coalesce(
        IF(
            trim(email, ' ') <> '',
            max(last_day) OVER (
                PARTITION BY translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            ),
            last_day
        ) < DATE '2021-07-01',
        true
    ) AS erased
    FROM people
)
SELECT
    table_name,
    row_key,
    erased,
    IF(erased, NULL, first_name) AS first_name,
    IF(erased, NULL, last_name) AS last_name,
    IF(erased, NULL, email) AS email,
    IF(erased, NULL, postal_code) AS postal_code,
    IF(erased, NULL, pet_name) AS pet_name
FROM judged
