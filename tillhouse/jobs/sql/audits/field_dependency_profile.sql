WITH members AS (
    SELECT
        ids.column_name AS determinant,
        field.column_name,
        count(nullif(field.text, '')) AS filled,
        count(DISTINCT nullif(field.text, '')) AS different
    FROM typed_values AS ids
    JOIN raw_values AS field USING (raw_row_id)
    WHERE ids.column_name IN ('sale_customer_id', 'sale_seller_id', 'sale_product_id')
        AND ids.state = 'valid'
        AND field.column_name <> ids.column_name
    GROUP BY ids.column_name, field.column_name, ids.source_file, ids.number
)
SELECT
    determinant,
    column_name,
    count(*) FILTER (filled > 1) AS tested_members,
    count(*) FILTER (different > 1) AS conflicting_members,
    (tested_members - conflicting_members) / nullif(tested_members, 0) AS consistency
FROM members
GROUP BY determinant, column_name
