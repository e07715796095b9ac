SELECT
    source_file,
    CASE WHEN incoming IS NULL THEN 'kept' WHEN held IS NULL THEN 'added' ELSE 'replaced' END AS action,
    coalesce(held, 0) AS rows_before,
    coalesce(incoming, held) AS rows_after
FROM (SELECT source_file, count(*) AS held FROM raw_sales GROUP BY source_file)
FULL JOIN (SELECT file_name AS source_file, records AS incoming FROM landing_files WHERE well_formed)
    USING (source_file)
