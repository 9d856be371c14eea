-- The outbound passengers of round trips whose return has none.
-- Uses: stored_round_trips
SELECT DISTINCT person_name, person_id, seat_id, price_id, return_booking AS booking_number
FROM stored_round_trips JOIN passengers ON passengers.booking_number = outbound_booking
WHERE return_rows = 0
