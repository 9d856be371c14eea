-- Each flight beside its aircraft's previous one.
-- Uses: timed_flights
SELECT flight_code, aircraft_id, departure_time, lag(flight_code) OVER rotation AS previous_flight,
       date_diff('minute', lag(arrival_time) OVER rotation, departure_time) AS ground_minutes,
       origin <> lag(destination) OVER rotation AS airport_break
FROM timed_flights
WHERE aircraft_id IS NOT NULL
WINDOW rotation AS (PARTITION BY aircraft_id ORDER BY departure_time, flight_code)
