"""Unoptimized DuckDB SQL reference implementations that define the results of some queries."""

EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a
    JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END
), reachable AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT r.vec_id, other FROM reachable r JOIN links l ON l.vec_id = reached
)
SELECT
    vec_id,
    (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
    min(reached) AS component_id,
    vec_id = min(reached) AS kept
FROM reachable r
GROUP BY vec_id
"""

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words FROM documents
), positions AS (
    SELECT doc_id, unnest(range(len(words))) AS position, unnest(words) AS word FROM split
), windows AS (
    SELECT *, if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM positions
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING
    )
), judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows
), marked AS (
    SELECT
        *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY position ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT gone), '')) AS kept_sha256
FROM documents
LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH split AS (
    SELECT
        is_item, id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[0-9a-z\x{80}-\x{10FFFF}]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, coalesce(text, '') AS text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), positions AS (
    SELECT is_item, id, len(words) AS n, unnest(range(n)) AS position, unnest(words) AS word
    FROM split
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY position ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING
    ) AS run
    FROM positions
), windows AS (
    SELECT is_item, id, position, width, array_to_string(run[:width], ' ') AS passage
    FROM ahead
    JOIN (SELECT DISTINCT least(n, 13) AS width FROM positions WHERE is_item)
        ON len(run) >= width AND (NOT is_item OR width = least(n, 13))
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.position, d.position + d.width)) AS hit
    FROM windows d
    JOIN windows i ON d.passage = i.passage AND i.is_item AND NOT d.is_item
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split
LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id, len(words)
"""
