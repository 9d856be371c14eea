-- The crew rows on timed flights.
-- Uses: timed_flights
SELECT * FROM flight_crews JOIN timed_flights USING (flight_code)
