SELECT table_name, key_value AS member_key
FROM dimension_members
ANTI JOIN fact_links USING (column_name, key_value)
