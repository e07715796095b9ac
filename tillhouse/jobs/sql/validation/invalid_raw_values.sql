SELECT raw_row_id, source_file, source_row_number, column_name, text AS raw_value, state AS problem
FROM typed_values
WHERE invalid
