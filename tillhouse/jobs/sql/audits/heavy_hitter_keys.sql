SELECT entity, key_value, count(*) AS estimated_records
FROM (
    UNPIVOT (
        SELECT store_natural_key AS store, supplier_natural_key AS supplier, source_file AS file FROM typed_records
    ) ON COLUMNS(*) INTO NAME entity VALUE key_value
)
GROUP BY entity, key_value
HAVING 100 * count(*) >= (SELECT count(*) FROM raw_sales)
