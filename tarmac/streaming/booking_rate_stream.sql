-- Requests and their manifest records per hour and card issuer.
-- Uses: parse_manifests
SELECT date_trunc('hour', time_of_booking) AS hour_start, card_issued_by,
       count(DISTINCT request_id) AS request_count, count(record_index) AS traveller_count
FROM (SELECT DISTINCT * FROM booking_requests) LEFT JOIN parse_manifests USING (request_id)
WHERE time_of_booking IS NOT NULL
GROUP BY hour_start, card_issued_by
