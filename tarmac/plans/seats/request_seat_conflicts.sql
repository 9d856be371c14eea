-- What stands against the seats that each leg asks for.
-- Uses: seats_requested, expand_booking_legs, occupied_seats
WITH judged AS (
    SELECT request_id, leg, asked.seat_id,
           CASE WHEN (seat.aircraft_id = flights.aircraft_id) IS NOT TRUE THEN 'elsewhere'
                WHEN held.seat_id IS NOT NULL THEN 'held'
                WHEN request_id > min(request_id) OVER (PARTITION BY asked.flight_code, asked.seat_id) THEN 'asked'
           END AS obstacle
    FROM seats_requested AS asked
    JOIN flights ON flights.flight_code = asked.flight_code
    LEFT JOIN aircraft_seats AS seat ON seat.seat_id = asked.seat_id
    LEFT JOIN occupied_seats AS held ON held.flight_code = asked.flight_code AND held.seat_id = asked.seat_id
)
SELECT request_id, leg, flight_code, count(seat_id) AS seats_asked,
       count(*) FILTER (obstacle = 'elsewhere') AS not_on_aircraft,
       count(*) FILTER (obstacle = 'held') AS already_held,
       count(*) FILTER (obstacle = 'asked') AS asked_earlier
FROM expand_booking_legs JOIN flights USING (flight_code) LEFT JOIN judged USING (request_id, leg)
GROUP BY request_id, leg, flight_code
