SELECT
    source_file,
    source_sale_id,
    count(*) AS row_count,
    count(DISTINCT sale_key) AS sale_keys,
    min(sale_key) AS first_sale_key,
    count(DISTINCT row(*COLUMNS(* EXCLUDE (sale_key)))) > 1 AS conflicting
FROM prior_fact_sales
GROUP BY source_file, source_sale_id
HAVING row_count > 1
