-- The known seats that passengers hold under each flight code.
SELECT DISTINCT flight_code, seat_id
FROM passengers JOIN bookings USING (booking_number) JOIN aircraft_seats USING (seat_id)
WHERE flight_code IS NOT NULL
