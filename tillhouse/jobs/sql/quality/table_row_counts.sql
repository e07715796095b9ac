SELECT
    unnest(['raw.mock_data', 'dw.fact_sales']) AS table_name,
    unnest([(SELECT count(*) FROM raw_sales), (SELECT count(*) FROM prior_fact_sales)]) AS row_count
