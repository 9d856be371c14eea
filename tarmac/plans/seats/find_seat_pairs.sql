-- The answer to each seat search.
-- Uses: resolved_searches, first_seat_pair_per_flight
SELECT request_id, flight_code, first_seat, one.seat_placement AS first_seat_placement,
       second_seat, other.seat_placement AS second_seat_placement
FROM resolved_searches
LEFT JOIN first_seat_pair_per_flight USING (flight_code, query_mode)
LEFT JOIN aircraft_seats AS one ON one.seat_id = first_seat
LEFT JOIN aircraft_seats AS other ON other.seat_id = second_seat
