-- The verdict on each request, and the booking numbers of the accepted ones.
-- Uses: validate_round_trips, parse_manifests, expand_booking_legs, resolve_booking_numbers
WITH faults AS (
    SELECT DISTINCT request_id,
           CASE WHEN reason IS NOT NULL THEN reason
                WHEN time_of_booking IS NULL OR card_issued_by IS NULL OR cardholders_name IS NULL THEN 'missing_field'
                WHEN request_id IN (SELECT request_id FROM parse_manifests WHERE reason IS NOT NULL) THEN 'bad_manifest'
           END AS fault
    FROM booking_requests JOIN validate_round_trips USING (request_id)
), duplicates AS (
    SELECT request_id FROM resolve_booking_numbers WHERE match_count > 0
    UNION
    SELECT request_id FROM expand_booking_legs JOIN faults USING (request_id)
    WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY flight_code, time_of_booking, card_issued_by, cardholders_name
                               ORDER BY request_id, leg) > 1
), verdicts AS (
    SELECT request_id,
           coalesce(fault, CASE WHEN request_id IN (SELECT * FROM duplicates) THEN 'duplicate_booking' END) AS reason
    FROM faults
), numbered AS (
    SELECT request_id,
           (SELECT coalesce(max(booking_number), 0) FROM bookings)
               + 2 * row_number() OVER (ORDER BY request_id) AS return_booking
    FROM verdicts
    WHERE reason IS NULL
)
SELECT request_id, reason, return_booking - 1 AS outbound_booking, return_booking,
       CASE WHEN reason IS NULL THEN 2 * coalesce(records, 0) ELSE 0 END AS passenger_rows
FROM verdicts
LEFT JOIN numbered USING (request_id)
LEFT JOIN (SELECT request_id, count(*) AS records FROM parse_manifests GROUP BY request_id) USING (request_id)
