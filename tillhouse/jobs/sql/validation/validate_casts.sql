SELECT
    column_name,
    count(*) FILTER (state = 'blank') AS blank_values,
    count(*) FILTER (state = 'unreadable') AS unreadable_values,
    count(*) FILTER (state = 'out_of_range') AS out_of_range_values,
    count(*) FILTER (state = 'valid') AS valid_values,
    min(raw_row_id) FILTER (invalid) AS first_invalid_row_id
FROM typed_values
GROUP BY column_name
