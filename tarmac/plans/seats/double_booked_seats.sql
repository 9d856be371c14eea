-- The seats with two or more different passenger rows on one flight.
SELECT flight_code, seat_id, count(*) AS holder_rows, count(DISTINCT booking_number) AS booking_count,
       count(DISTINCT person_id) AS person_count,
       first(booking_number ORDER BY time_of_booking NULLS LAST, booking_number) AS first_booking
FROM (SELECT DISTINCT * FROM passengers) JOIN bookings USING (booking_number)
WHERE flight_code IS NOT NULL AND seat_id IS NOT NULL
GROUP BY flight_code, seat_id
HAVING count(*) > 1
