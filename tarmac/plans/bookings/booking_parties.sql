-- Each booking with its number of passenger rows.
SELECT *, (SELECT count(*) FROM passengers WHERE passengers.booking_number = bookings.booking_number) AS party
FROM bookings
