SELECT source_file, previous + 1 AS gap_start, id - 1 AS gap_end, (id - previous - 1)::BIGINT AS missing_ids
FROM (
    SELECT source_file, id, lag(id, 1, 0) OVER (PARTITION BY source_file ORDER BY id) AS previous
    FROM typed_records
    WHERE id >= 1
)
WHERE id - previous > 1
