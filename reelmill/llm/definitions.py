"""Brute-force DuckDB reference SQL that defines the expected results of the two near-duplicate queries."""

DUPLICATE_TEXTS_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(
        [concat_ws(' ', words[i], words[i + 1]) FOR i IN range(1, greatest(len(words), 2))]
    ) AS shingle
    FROM words WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

DUPLICATE_EMBEDDINGS_SQL = """
WITH RECURSIVE
usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
),
links AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
),
reach(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, other FROM reach JOIN links ON one = reached
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(reached) AS component_id,
    vec_id = min(reached) AS kept
FROM reach GROUP BY vec_id
"""
