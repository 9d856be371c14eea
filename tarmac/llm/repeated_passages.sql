WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, dense_rank() OVER (ORDER BY doc_id NULLS LAST) AS turn, doc_id,
           encode(coalesce(text, '')) AS bytes
    FROM documents
), suffixes AS (
    SELECT node, turn, place, bytes[place:place + 49] AS head
    FROM (SELECT *, unnest(generate_series(1, octet_length(bytes))) AS place FROM texts)
), judged AS (
    SELECT node, place, head[1:1] AS byte,
           octet_length(head) = 50 AND turn > min(turn) OVER (PARTITION BY head) AS repeats
    FROM suffixes
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY node ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY node ORDER BY place) AS opens FROM covered
)
SELECT doc_id,
       count(place) AS n_bytes,
       count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (node)
GROUP BY node, doc_id
