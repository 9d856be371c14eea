-- The stored flights that refiling gives another aircraft, with their held seats and both capacities.
-- Uses: upsert_refiled_flights, flight_load_factors
SELECT *, greatest(seats_to_move - new_capacity, 0) AS shortfall
FROM (
    SELECT flight_code, flights.aircraft_id AS old_aircraft, refiled.aircraft_id AS new_aircraft,
           capacity AS old_capacity, seats_held AS seats_to_move,
           (SELECT count(*) FROM aircraft_seats AS seat WHERE seat.aircraft_id = refiled.aircraft_id) AS new_capacity
    FROM flights JOIN upsert_refiled_flights AS refiled USING (flight_code) JOIN flight_load_factors USING (flight_code)
    WHERE flights.aircraft_id IS DISTINCT FROM refiled.aircraft_id
)
