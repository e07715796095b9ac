-- The records of the sales files, the header being record 0, with their fields still in quotes.
WITH lines AS (
    SELECT
        *,
        len(line_text) - len(replace(line_text, '"', '')) AS quotes,
        (sum(quotes) OVER (PARTITION BY file_name ORDER BY line_no) - quotes) % 2 = 0 AS starts_record
    FROM landing_lines
    WHERE file_name NOT LIKE '%/%' AND regexp_matches(file_name, '[.][cC][sS][vV]$')
),
numbered AS (
    SELECT *, count_if(starts_record) OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS record_no FROM lines
),
joined AS (
    SELECT file_name, record_no, count(*) AS line_count, string_agg(line_text, chr(10) ORDER BY line_no) AS whole
    FROM numbered
    GROUP BY ALL
)
SELECT
    file_name,
    record_no,
    line_count,
    ',' || regexp_replace(whole, IF(record_no = 0, '^\x{FEFF}|\r$', '\r$'), '', 'g') AS body,
    regexp_extract_all(body, ',("(?:[^"]|"")*"|[^",]*)', 1) AS fields,
    regexp_full_match(body, '(,("([^"]|"")*"|[^",]*))+') AND (record_no = 0 OR len(fields) = 50) AS sound
FROM joined
