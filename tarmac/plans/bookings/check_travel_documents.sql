-- Each well-formed manifest record, with the stored passenger rows that have its document and also its name.
-- Uses: parse_manifests
SELECT request_id, record_index, person_id, person_name,
       coalesce(by_document, 0) AS document_rows, coalesce(by_name, 0) AS same_name_rows,
       CASE WHEN by_document IS NULL THEN 'new_document'
            WHEN by_name IS NULL THEN 'other_name'
            ELSE 'known' END AS status
FROM parse_manifests
LEFT JOIN (SELECT person_id, count(*) AS by_document FROM passengers GROUP BY ALL) USING (person_id)
LEFT JOIN (SELECT person_id, person_name, count(*) AS by_name FROM passengers GROUP BY ALL)
    USING (person_id, person_name)
WHERE reason IS NULL
