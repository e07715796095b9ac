SELECT
    column_name,
    coalesce(sum(records) FILTER (text IS NULL), 0)::BIGINT AS null_values,
    coalesce(sum(records) FILTER (text = ''), 0)::BIGINT AS empty_values,
    count(nullif(text, '')) AS distinct_values,
    max(length(nullif(text, '')))::INTEGER AS max_length,
    first(text ORDER BY records DESC, text) FILTER (text <> '') AS top_value,
    coalesce(max(records) FILTER (text <> ''), 0) AS top_count
FROM (SELECT column_name, text, count(*) AS records FROM raw_values GROUP BY ALL)
GROUP BY column_name
