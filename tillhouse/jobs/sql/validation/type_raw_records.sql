SELECT
    raw_row_id,
    COLUMNS('^(id|customer_age|sale_.*|product_(price|quantity|weight|rating|reviews|.*_date))$'),
    coalesce(array_to_string(invalid, ','), '') AS invalid_fields
FROM typed_records
