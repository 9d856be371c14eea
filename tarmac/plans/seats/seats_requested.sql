-- The different seats that each request's well-formed records ask for, on each leg.
-- Uses: expand_booking_legs, parse_manifests
SELECT DISTINCT request_id, leg, flight_code, seat_id
FROM expand_booking_legs JOIN parse_manifests USING (request_id)
WHERE reason IS NULL
