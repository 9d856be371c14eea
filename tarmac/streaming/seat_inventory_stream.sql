-- Each flight's inventory once all passenger rows have arrived.
-- Uses: flight_load_factors, first_seat_pair_per_flight
SELECT flight_code, seats_held, capacity - seats_held AS seats_vacant, first_seat
FROM flight_load_factors JOIN first_seat_pair_per_flight USING (flight_code)
WHERE query_mode = 1
