SELECT
    store_natural_key,
    date_trunc('week', sale_date)::DATE AS week_start,
    count(*) AS record_count,
    sum(sale_total_price)::DECIMAL(22, 2) AS total_amount,
    count(*) FILTER (late) AS late_records,
    coalesce(sum(sale_total_price) FILTER (late), 0)::DECIMAL(22, 2) AS late_amount
FROM (SELECT *, make_timestamp(epoch_us(imported_at))::DATE - sale_date > 30 AS late FROM typed_records)
WHERE sale_date IS NOT NULL AND sale_total_price IS NOT NULL
GROUP BY ALL
