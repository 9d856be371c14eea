-- The different passenger rows of each dated flight, numbered in seat order.
SELECT flight_code,
       row_number() OVER (PARTITION BY flight_code
                          ORDER BY seat_id NULLS LAST, booking_number, person_id NULLS LAST,
                                   person_name NULLS LAST, price_id NULLS LAST) AS list_number,
       flight_date, booking_number, person_name, person_id, seat_id, price_id, seat_row, seat_placement
FROM (SELECT DISTINCT * FROM passengers) JOIN bookings USING (booking_number) JOIN flights USING (flight_code)
LEFT JOIN aircraft_seats USING (seat_id, aircraft_id)
WHERE flight_date IS NOT NULL
