UNPIVOT (
    SELECT
        count(DISTINCT sale_date) AS dim_date,
        count(DISTINCT nullif(product_category, '')) AS dim_product_category,
        count(DISTINCT nullif(pet_category, '')) AS dim_pet_category,
        count(DISTINCT sale_customer_id || '@' || source_file) AS dim_customer,
        count(DISTINCT sale_seller_id || '@' || source_file) AS dim_seller,
        count(DISTINCT store_natural_key) AS dim_store,
        count(DISTINCT supplier_natural_key) AS dim_supplier,
        (SELECT count(*) FROM defining_records) AS dim_product,
        (SELECT count(*) FROM sale_records) AS fact_sales
    FROM typed_records
) ON COLUMNS(*) INTO NAME table_name VALUE row_count
