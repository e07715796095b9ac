SELECT
    file_name,
    CASE well_formed WHEN true THEN 'loaded' WHEN false THEN 'malformed' ELSE 'skipped' END AS status,
    line_count,
    IF(well_formed, records, NULL) AS record_count,
    IF(well_formed, multiline, NULL) AS multiline_records,
    first_bad::BIGINT AS first_bad_record
FROM (SELECT file_name, count(*) AS line_count FROM landing_lines GROUP BY file_name)
LEFT JOIN landing_files USING (file_name)
