-- One row per non-blank manifest record, typed if it is well formed.
WITH pieces AS (
    SELECT request_id, unnest(string_split(manifest, '|')) AS record_text,
           CAST(generate_subscripts(string_split(manifest, '|'), 1) - 1 AS INTEGER) AS record_index
    FROM (SELECT DISTINCT * FROM booking_requests)
), judged AS (
    SELECT *, string_split(record_text, ',') AS parts,
           CASE WHEN len(parts) = 4
                 AND regexp_full_match(parts[3], ' *[+-]?[0-9]+ *') AND TRY_CAST(parts[3] AS BIGINT) IS NOT NULL
                 AND regexp_full_match(parts[4], ' *[+-]?[0-9]+ *') AND TRY_CAST(parts[4] AS BIGINT) IS NOT NULL
                THEN parts END AS fields
    FROM pieces
    WHERE trim(record_text, ' ') <> ''
)
SELECT request_id, record_index, record_text, fields[1] AS person_name, fields[2] AS person_id,
       CAST(fields[3] AS BIGINT) AS seat_id, CAST(fields[4] AS BIGINT) AS price_id,
       CASE WHEN fields IS NULL THEN 'bad_manifest' END AS reason
FROM judged
