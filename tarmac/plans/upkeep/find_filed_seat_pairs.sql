-- The answer to each seat search, with the date that it asks about.
-- Uses: find_seat_pairs
SELECT request_id, flight_date, find_seat_pairs.* EXCLUDE (request_id)
FROM find_seat_pairs JOIN (SELECT DISTINCT request_id, flight_date FROM seat_requests) USING (request_id)
