SELECT *
FROM (
    SELECT
        date_key,
        full_date,
        unnest(['date_key', 'year', 'quarter', 'month', 'day', 'day_of_week']) AS column_name,
        unnest([date_key, year, quarter, month, day, day_of_week]) AS stored_value,
        unnest([
            strftime(full_date, '%Y%m%d')::BIGINT,
            year(full_date), quarter(full_date), month(full_date), day(full_date), isodow(full_date)
        ]) AS implied_value
    FROM prior_dim_date
    WHERE full_date IS NOT NULL
)
WHERE stored_value IS DISTINCT FROM implied_value
