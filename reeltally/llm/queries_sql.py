"""Brute-force DuckDB SQL reference implementations of two of the corpus queries."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

DOCUMENTS_WITHOUT_BOILERPLATE = """
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents
), numbered AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM numbered
), boilerplate AS (
    SELECT content, true AS removed
    FROM (SELECT DISTINCT content, source FROM lines WHERE content <> '')
    GROUP BY content
    HAVING count(*) >= 5
), cleaned AS (
    SELECT doc_id, count(removed) AS lines_removed,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate USING (content)
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(lines_removed, 0) AS lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
