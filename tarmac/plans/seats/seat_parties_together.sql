-- The first run of vacant seats that holds each bookable leg's whole party, preferably on one side of the aisle.
-- Uses: book_round_trips, expand_booking_legs, vacant_seat_blocks, vacant_seats
WITH parties AS (
    SELECT request_id, leg, flight_code, CAST(passenger_rows // 2 AS INTEGER) AS party_size
    FROM expand_booking_legs JOIN book_round_trips USING (request_id)
    WHERE reason IS NULL
), runs AS (
    SELECT flight_code, query_mode, first_seat, seat_count FROM vacant_seat_blocks
    UNION ALL
    SELECT flight_code, 1, seat_id, 1 FROM vacant_seats
)
SELECT request_id, leg, parties.flight_code, party_size,
       CASE WHEN party_size = 0 THEN 'no_party'
            WHEN query_mode = 1 THEN 'together'
            WHEN query_mode = 0 THEN 'across_aisle'
            WHEN party_size <= (SELECT count(*) FROM vacant_seats WHERE flight_code = parties.flight_code) THEN 'split'
            ELSE 'no_room' END AS seating,
       first_seat, first_seat + (party_size - 1) AS last_seat
FROM parties LEFT JOIN runs ON runs.flight_code = parties.flight_code AND party_size BETWEEN 1 AND seat_count
QUALIFY row_number() OVER (PARTITION BY request_id, leg ORDER BY query_mode DESC, first_seat) = 1
