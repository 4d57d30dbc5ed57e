"""Brute-force DuckDB SQL reference queries used to validate the two near-duplicate jobs."""

_COMPONENTS = """
reached(id, other) AS (
    SELECT id, id FROM items
    UNION
    SELECT links.b, reached.other FROM reached JOIN links ON links.a = reached.id
    WHERE reached.other < links.b
),
grouped AS (
    SELECT id, min(other) AS component_id, (SELECT count(*) FROM links WHERE a = id) AS n_links
    FROM reached GROUP BY id
)"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
items AS (
    SELECT id, list_distinct(list_transform(
        range(1, greatest(len(words) - 3, least(len(words), 1) + 1)),
        lambda n: array_to_string(words[n:n + 4], ' '))) AS shingles
    FROM split
),
postings AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM items),
links AS (
    SELECT x.id AS a, y.id AS b
    FROM postings x JOIN postings y ON x.shingle = y.shingle AND x.id != y.id
    GROUP BY x.id, y.id, x.size, y.size
    HAVING 100 * count(*) >= 75 * (x.size + y.size - count(*))
),{_COMPONENTS}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, n_links
FROM items JOIN grouped USING (id)"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
comparable AS MATERIALIZED (
    SELECT * FROM items
    WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
    AND len(list_filter(vector, lambda x: x != 0)) > 0
),
links AS (
    SELECT x.id AS a, y.id AS b
    FROM comparable x JOIN comparable y
    ON x.label = y.label AND len(x.vector) = len(y.vector) AND x.id != y.id
    WHERE list_cosine_similarity(x.vector, y.vector) >= 0.98
),{_COMPONENTS}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM grouped"""
