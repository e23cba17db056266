"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed
    ANTI JOIN (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeats)
        USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

BENCHMARK_LEAKS = r"""
WITH split AS (
    SELECT kind, id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS words
    FROM (
        SELECT 'document' AS kind, doc_id AS id, text FROM documents
        UNION SELECT 'item', item_id, text FROM benchmark
    )
), placed AS (
    SELECT kind, id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT kind, id, string_agg(word, ' ') OVER (
        PARTITION BY kind, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM placed QUALIFY place <= greatest(n_words - 4, 1)
), wanted AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size
    FROM shingles WHERE kind = 'item'
), leaks AS (
    SELECT id AS doc_id, item_id, count(*) / size AS containment
    FROM shingles JOIN wanted USING (shingle) WHERE kind = 'document'
    GROUP BY id, item_id, size HAVING 10 * count(*) >= 8 * size
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
    coalesce(max(containment), 0) AS containment,
    last(item_id ORDER BY containment, item_id) AS item_id
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id
"""
