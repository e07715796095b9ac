WITH folded AS (
    SELECT
        supplier_key,
        nullif(translate(
            trim(COLUMNS(['supplier_name', 'city', 'country']), ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ), '')
    FROM prior_dim_supplier
),
-- DuckDB counts edits in bytes, so the code points of each pair are first mapped to ASCII characters.
neighbours AS (
    SELECT
        a.supplier_key AS supplier_key_a,
        b.supplier_key AS supplier_key_b,
        a.supplier_name AS name_a,
        b.supplier_name AS name_b,
        array_to_string(list_sort(list_distinct(string_split(name_a || name_b, ''))), '') AS used,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS plain
    FROM folded AS a
    JOIN folded AS b USING (city, country)
    WHERE a.supplier_key < b.supplier_key
)
SELECT
    supplier_key_a,
    supplier_key_b,
    levenshtein(translate(name_a, used, plain), translate(name_b, used, plain))::INTEGER AS edit_distance
FROM neighbours
WHERE edit_distance <= 2
