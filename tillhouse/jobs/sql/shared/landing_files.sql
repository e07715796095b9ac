-- One row per sales file.
SELECT
    file_name,
    bool_and(sound) AS well_formed,
    count(*) - 1 AS records,
    count(*) FILTER (record_no > 0 AND line_count > 1) AS multiline,
    min(record_no) FILTER (NOT sound) AS first_bad
FROM landing_records
GROUP BY file_name
