WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents
), placed AS (
    SELECT node, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM (SELECT node, regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words FROM texts)
), shingles AS (
    SELECT DISTINCT node, string_agg(word, ' ') OVER five_words AS shingle
    FROM placed
    WINDOW five_words AS (PARTITION BY node ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
), sized AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY node) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT own.node, other.node AS neighbour
    FROM sized AS own JOIN sized AS other USING (shingle)
    GROUP BY own.node, other.node, own.size, other.size
    HAVING 100 * count(*) >= 85 * (own.size + other.size - count(*))
), reached AS (
    SELECT node, doc_id FROM texts
    UNION
    SELECT neighbour, doc_id FROM reached JOIN links USING (node)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts
JOIN (SELECT node, min(doc_id) AS component_id FROM reached GROUP BY node) USING (node)
LEFT JOIN (SELECT DISTINCT node, size FROM sized) USING (node)
