SELECT
    dense_rank() OVER (ORDER BY supplier_natural_key) AS supplier_key,
    supplier_natural_key,
    supplier_name,
    supplier_contact AS contact_name,
    COLUMNS('^supplier_(email|phone|address|city|country)') AS '\1'
FROM typed_records
QUALIFY raw_row_id = min(raw_row_id) OVER (PARTITION BY supplier_natural_key)
