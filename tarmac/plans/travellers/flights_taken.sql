-- Each travel document and flight code that it is booked on.
SELECT DISTINCT person_id, flight_code FROM passengers JOIN bookings USING (booking_number) WHERE person_id IS NOT NULL
