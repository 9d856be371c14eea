-- The purchases of exactly two mirrored flights, and who flies out without returning.
-- Uses: booking_parties, flight_routes
WITH firsts AS (
    SELECT * FROM booking_parties
    WHERE flight_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY time_of_booking, card_issued_by, cardholders_name, flight_code
                               ORDER BY booking_number) = 1
), legs AS (
    SELECT * FROM firsts LEFT JOIN flight_routes USING (flight_code)
    QUALIFY count(*) OVER (PARTITION BY time_of_booking, card_issued_by, cardholders_name) = 2
)
SELECT there.booking_number AS outbound_booking, back.booking_number AS return_booking,
       CAST(back.flight_date - there.flight_date AS INTEGER) AS stay_days,
       there.party AS outbound_rows, back.party AS return_rows,
       (SELECT count(person_id) FROM (
            SELECT person_id FROM passengers WHERE booking_number = there.booking_number
            EXCEPT
            SELECT person_id FROM passengers WHERE booking_number = back.booking_number
       )) AS not_returning
FROM legs AS there JOIN legs AS back USING (time_of_booking, card_issued_by, cardholders_name)
WHERE there.booking_number < back.booking_number
  AND there.originating_airport = back.destination_airport AND there.destination_airport = back.originating_airport
