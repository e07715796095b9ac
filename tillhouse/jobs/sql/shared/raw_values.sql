-- One row per raw record and CSV field.
SELECT *
FROM raw_sales
UNPIVOT INCLUDE NULLS (
    text FOR column_name IN (COLUMNS(* EXCLUDE (raw_row_id, source_file, source_row_number, imported_at)))
)
