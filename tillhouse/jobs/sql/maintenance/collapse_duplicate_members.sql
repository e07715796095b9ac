SELECT table_name, key_value AS old_key, new_key, count(child) AS rows_repointed
FROM (
    SELECT *, min(key_value) OVER (PARTITION BY table_name, business_key) AS new_key
    FROM dimension_members
    WHERE business_key IS NOT NULL
)
LEFT JOIN fact_links USING (column_name, key_value)
WHERE key_value <> new_key
GROUP BY ALL
