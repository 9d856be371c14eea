-- The stored bookings with the flight, time and payer of each leg.
-- Uses: expand_booking_legs
SELECT request_id, leg, flight_code, count(booking_number) AS match_count,
       CASE count(booking_number) WHEN 1 THEN min(booking_number) END AS booking_number
FROM expand_booking_legs LEFT JOIN bookings USING (flight_code, time_of_booking, card_issued_by, cardholders_name)
GROUP BY request_id, leg, flight_code
