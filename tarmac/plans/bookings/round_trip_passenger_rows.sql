-- Each record of each accepted request on both legs.
-- Uses: book_round_trips, parse_manifests, expand_booking_legs
SELECT request_id, leg, record_index, outbound_booking + leg AS booking_number,
       person_name, person_id, seat_id, price_id
FROM book_round_trips JOIN expand_booking_legs USING (request_id) JOIN parse_manifests USING (request_id)
WHERE book_round_trips.reason IS NULL
