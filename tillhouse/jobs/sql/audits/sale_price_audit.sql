SELECT
    source_file,
    count(*) AS sales_count,
    count(*) FILTER (sale_total_amount <> expected) AS total_mismatches,
    coalesce(sum(sale_total_amount - expected), 0)::DECIMAL(38, 2) AS net_difference,
    count(*) FILTER (unit_price <> price) AS off_list_sales
FROM (SELECT *, sale_quantity * unit_price::DECIMAL(24, 2) AS expected FROM wide_facts)
GROUP BY source_file
