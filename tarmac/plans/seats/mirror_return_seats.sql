-- Seats on the return aircraft for those who hold seats of the outbound one: the matching seat, else the lowest left.
-- Uses: stored_round_trips, vacant_seats
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY aircraft_id, seat_row, seat_placement ORDER BY seat_id) AS seat_rank
    FROM aircraft_seats
), legs AS (
    SELECT booking_number, flight_code, aircraft_id FROM bookings JOIN flights USING (flight_code)
), moves AS (
    SELECT DISTINCT return_booking, held.seat_id AS old_seat_id, back.flight_code, twin.seat_id AS matching_seat
    FROM stored_round_trips
    JOIN legs AS there ON there.booking_number = outbound_booking
    JOIN legs AS back ON back.booking_number = return_booking
    JOIN passengers ON passengers.booking_number = return_booking
    JOIN placed AS held ON held.seat_id = passengers.seat_id AND held.aircraft_id = there.aircraft_id
    LEFT JOIN placed AS twin ON twin.aircraft_id = back.aircraft_id AND twin.seat_row = held.seat_row
                            AND twin.seat_placement = held.seat_placement AND twin.seat_rank = held.seat_rank
    WHERE there.aircraft_id IS DISTINCT FROM back.aircraft_id
), matched AS (
    SELECT moves.*
    FROM moves JOIN vacant_seats AS seat ON seat.flight_code = moves.flight_code AND seat_id = matching_seat
    QUALIFY row_number() OVER (PARTITION BY moves.flight_code, matching_seat ORDER BY return_booking, old_seat_id) = 1
), waiting AS (
    SELECT *, row_number() OVER (PARTITION BY flight_code ORDER BY return_booking, old_seat_id) AS turn
    FROM (FROM moves EXCEPT FROM matched)
), unclaimed AS (
    SELECT *, row_number() OVER (PARTITION BY flight_code ORDER BY seat_id) AS turn
    FROM (SELECT flight_code, seat_id FROM vacant_seats EXCEPT SELECT flight_code, matching_seat FROM matched)
)
SELECT *, 'matched' AS outcome, matching_seat AS new_seat_id FROM matched
UNION ALL
SELECT waiting.* EXCLUDE (turn), IF(seat_id IS NULL, 'no_seat', 'other_seat'), seat_id
FROM waiting LEFT JOIN unclaimed USING (flight_code, turn)
