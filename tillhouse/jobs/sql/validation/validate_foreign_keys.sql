SELECT
    child AS table_name,
    column_name,
    count(key_value) FILTER (parent.table_name IS NULL) AS violations,
    count(DISTINCT key_value) FILTER (parent.table_name IS NULL) AS missing_keys,
    IF(violations = 0, 'PASS', 'FAIL') AS status
FROM fact_links
LEFT JOIN dimension_members AS parent USING (column_name, key_value)
GROUP BY child, column_name
