"""DuckDB reference queries over a data folder's tables, for the parts of the corpus jobs that SQL can express.

The queries compare words rather than hashes, and check every window and every overlapping pair.
"""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Rule-based verdicts only. These are the complete result when pages have no aliases.
URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES
    ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), urls AS (
    SELECT page_id,
        {_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT urls.*, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

BASE_SIGNALS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL.format("text")} AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, start FROM texts, unnest(range(1, len(words) - 3)) AS starts(start)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[start:start + 4]) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered FROM windows, range(5) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)"""

REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
    FROM placed
), judged AS (
    SELECT *, len(run) = 20 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS later
    FROM windows
), cut AS (SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN cut USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS_SQL.format(_LOWER_SQL.format("text"))} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 2], ' ') AS shingle
    FROM texts, unnest(range(1, greatest(len(words) - 1, 2))) AS starts(start) WHERE len(words) > 0
), sizes AS (SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS source, b.doc_id AS target FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS source FROM texts UNION SELECT doc_id, target FROM reached JOIN links USING (source)
)
SELECT doc_id, size AS n_shingles, min(source) AS component_id, doc_id = component_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, size"""
