"""DuckDB reference implementations of selected corpus queries, used by the tests to verify results."""

from string import ascii_lowercase, ascii_uppercase

_TO_LOWER = f"'{ascii_uppercase}', '{ascii_lowercase}'"

DEDUPLICATED_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS pieces FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_TO_LOWER}) AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3 AND doc_id < max(doc_id) OVER same AS dropped
    FROM keyed
    WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_TO_LOWER}), '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER (PARTITION BY doc_id ORDER BY place)) AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM worded)
    QUALIFY place < n OR n = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
