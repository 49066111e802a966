"""Brute-force DuckDB SQL reference queries for testing the operators."""

BEST_SCORING_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON len(q.steps) = len(c.steps) AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""

REPEATED_LINE_RUNS = """
WITH lines AS (
    SELECT doc_id, unnest(parts) AS content, generate_subscripts(parts, 1) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
filled AS (
    SELECT doc_id, line, trim(content, ' ' || chr(9) || chr(13)) AS trimmed FROM lines WHERE trimmed <> ''
),
triples AS (
    SELECT doc_id, line AS first_line, lead(line, 2) OVER in_order AS last_line,
        [trimmed, lead(trimmed) OVER in_order, lead(trimmed, 2) OVER in_order] AS contents
    FROM filled
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY line)
),
later AS (
    SELECT * FROM triples
    WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
),
boilerplate AS (
    SELECT doc_id, line FROM filled
    QUALIFY row_number() OVER (PARTITION BY trimmed ORDER BY doc_id, line) > 1
        AND (strlen(trimmed) >= 50 OR count(DISTINCT doc_id) OVER (PARTITION BY trimmed) >= 20)
),
removed AS (
    SELECT doc_id, unnest(generate_series(first_line, last_line)) AS line, true AS gone FROM later
    UNION
    SELECT doc_id, line, true FROM boilerplate
),
judged AS (
    SELECT *, gone AND lag(gone) OVER (PARTITION BY doc_id ORDER BY line) IS NULL AS starts_run
    FROM lines LEFT JOIN removed USING (doc_id, line)
)
SELECT
    doc_id,
    IF(count(line) > 0, coalesce(string_agg(content, chr(10) ORDER BY line) FILTER (gone IS NULL), ''), NULL) AS text,
    count(gone) AS n_lines_removed,
    count(*) FILTER (starts_run) AS n_runs
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
