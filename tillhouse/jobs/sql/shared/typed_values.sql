-- One row per raw record and typed field, with the number or day that it reads as and its state.
WITH rules (column_name, kind, low, high) AS (
    VALUES
        ('id', 'integer', NULL, NULL),
        ('customer_age', 'integer', 0, NULL),
        ('product_price', 'money', 0, NULL),
        ('product_quantity', 'integer', 0, NULL),
        ('sale_date', 'date', NULL, NULL),
        ('sale_customer_id', 'integer', NULL, NULL),
        ('sale_seller_id', 'integer', NULL, NULL),
        ('sale_product_id', 'integer', NULL, NULL),
        ('sale_quantity', 'integer', 0, NULL),
        ('sale_total_price', 'money', 0, NULL),
        ('product_weight', 'weight', 0, NULL),
        ('product_rating', 'rating', 0, 5),
        ('product_reviews', 'integer', 0, NULL),
        ('product_release_date', 'date', NULL, NULL),
        ('product_expiry_date', 'date', NULL, NULL)
)
SELECT
    raw_values.*,
    place,
    trim(text, E' \t\n\r\f' || chr(11)) AS bare,
    CASE
        WHEN kind = 'integer' THEN IF(regexp_full_match(bare, '[+-]?[0-9]+'), try_cast(bare AS INTEGER), NULL)
        WHEN NOT regexp_full_match(bare, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN NULL
        WHEN kind = 'money' THEN try_cast(try_cast(bare AS DECIMAL(18, 2)) AS DECIMAL(12, 2))
        WHEN kind = 'weight' THEN try_cast(try_cast(bare AS DECIMAL(18, 2)) AS DECIMAL(10, 2))
        WHEN kind = 'rating' THEN try_cast(try_cast(bare AS DECIMAL(18, 1)) AS DECIMAL(3, 1))
    END AS number,
    CASE
        WHEN kind = 'date' AND regexp_full_match(bare, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND bare NOT LIKE '%0000'
            THEN try_strptime(bare, '%m/%d/%Y')::DATE
    END AS calendar_day,
    CASE
        WHEN coalesce(text, '') = '' THEN 'blank'
        WHEN number IS NULL AND calendar_day IS NULL THEN 'unreadable'
        WHEN number < low OR number > high THEN 'out_of_range'
        ELSE 'valid'
    END AS state,
    state NOT IN ('blank', 'valid') AS invalid
FROM raw_values
JOIN (SELECT *, row_number() OVER () AS place FROM rules) USING (column_name)
