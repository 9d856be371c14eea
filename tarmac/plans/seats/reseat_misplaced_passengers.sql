-- Passengers without a proper seat, each with a vacant one while those last.
-- Uses: vacant_seats
WITH listed AS (
    SELECT *, row_number() OVER (PARTITION BY flight_code
                                 ORDER BY booking_number, seat_id NULLS FIRST, person_id NULLS FIRST,
                                          person_name NULLS FIRST, price_id NULLS FIRST) AS line
    FROM (SELECT DISTINCT * FROM passengers) JOIN bookings USING (booking_number) JOIN flights USING (flight_code)
), judged AS (
    SELECT listed.*,
           CASE WHEN listed.seat_id IS NULL THEN 'no_seat'
                WHEN seat.seat_id IS NULL THEN 'wrong_aircraft'
                WHEN line > min(line) OVER (PARTITION BY flight_code, listed.seat_id) THEN 'seat_taken' END AS problem
    FROM listed
    LEFT JOIN aircraft_seats AS seat ON seat.seat_id = listed.seat_id AND seat.aircraft_id = listed.aircraft_id
)
SELECT flight_code, booking_number, seat_id, person_id, person_name, price_id, problem, new_seat_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_code ORDER BY line) AS turn FROM judged WHERE problem IS NOT NULL
)
LEFT JOIN (
    SELECT flight_code, seat_id AS new_seat_id, row_number() OVER (PARTITION BY flight_code ORDER BY seat_id) AS turn
    FROM vacant_seats
) USING (flight_code, turn)
