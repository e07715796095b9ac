WITH files AS (
    SELECT
        source_file,
        min(imported_at) AS imported,
        count(*) AS record_count,
        list_sort(list([*COLUMNS(* EXCLUDE (raw_row_id, source_file, source_row_number, imported_at))])) AS records
    FROM raw_sales
    GROUP BY source_file
)
SELECT
    source_file,
    first_value(source_file) OVER (PARTITION BY records ORDER BY imported, source_file) AS original_file,
    record_count
FROM files
QUALIFY source_file <> original_file
