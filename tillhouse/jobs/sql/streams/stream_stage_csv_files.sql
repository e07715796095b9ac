SELECT * EXCLUDE (raw_row_id) FROM staged_records
