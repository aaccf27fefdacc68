"""Brute-force DuckDB reference implementations of the corpus queries that have a single correct result."""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, 1) + 1)]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * shared >= 75 * (x.n + y.n - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = """
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
    )
), judged AS (
    SELECT *, bare <> '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 5 AS goes FROM lines
)
SELECT doc_id,
    if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), ''), NULL) AS text,
    count(line)::INT AS n_lines, count(*) FILTER (goes)::INT AS n_removed_lines
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
