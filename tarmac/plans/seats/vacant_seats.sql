-- The seats of each flight's aircraft that nobody holds on that flight.
-- Uses: occupied_seats
SELECT flight_code, seat_id, seat_row, seat_placement
FROM flights JOIN aircraft_seats USING (aircraft_id) ANTI JOIN occupied_seats USING (flight_code, seat_id)
