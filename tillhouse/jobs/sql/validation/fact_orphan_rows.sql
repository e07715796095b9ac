SELECT DISTINCT
    child_key AS sale_key,
    column_name,
    key_value,
    IF(key_value IS NULL, 'null_key', 'unknown_key') AS problem
FROM fact_links
ANTI JOIN dimension_members USING (column_name, key_value)
WHERE child = 'prior_fact_sales'
