-- Each travel document's flights that overlap others of its flights.
-- Uses: flights_taken, timed_flights
WITH airborne AS (SELECT * FROM flights_taken JOIN timed_flights USING (flight_code))
SELECT person_id, one.flight_code, one.departure_time, count(*) AS clash_count
FROM airborne AS one JOIN airborne AS other USING (person_id)
WHERE one.flight_code <> other.flight_code
  AND one.departure_time < other.arrival_time AND other.departure_time < one.arrival_time
GROUP BY ALL
