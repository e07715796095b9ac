SELECT
    strftime(sale_date, '%Y%m%d')::INTEGER AS date_key,
    sale_date AS full_date,
    year(sale_date)::SMALLINT AS year,
    quarter(sale_date)::SMALLINT AS quarter,
    month(sale_date)::SMALLINT AS month,
    day(sale_date)::SMALLINT AS day,
    isodow(sale_date)::SMALLINT AS day_of_week
FROM typed_records
WHERE sale_date IS NOT NULL
GROUP BY sale_date
