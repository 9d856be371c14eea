-- The two bookings of each accepted request.
-- Uses: book_round_trips, expand_booking_legs
SELECT request_id, leg, flight_code, outbound_booking + leg AS booking_number, passenger_rows // 2 AS passenger_rows
FROM book_round_trips JOIN expand_booking_legs USING (request_id)
WHERE reason IS NULL
