-- The duties that start away from where the one before ended, with the direct flight that gets there first.
-- Uses: crew_duties, timed_flights
WITH stranded AS (
    SELECT employee_id, flight_code, origin AS needed_at, departure_time,
           lag(flight_code) OVER roster AS previous_flight, lag(destination) OVER roster AS landed_at,
           lag(arrival_time) OVER roster AS landing_time
    FROM (SELECT DISTINCT * EXCLUDE (flight_crew_id) FROM crew_duties)
    WINDOW roster AS (PARTITION BY employee_id ORDER BY departure_time, flight_code)
    QUALIFY landed_at <> needed_at
)
SELECT employee_id, stranded.flight_code, previous_flight, landed_at, needed_at,
       date_diff('minute', landing_time, stranded.departure_time) AS minutes_between,
       first(ride.flight_code ORDER BY ride.arrival_time, ride.flight_code) AS positioning_flight
FROM stranded
LEFT JOIN timed_flights AS ride
  ON ride.origin = landed_at AND ride.destination = needed_at
 AND ride.departure_time >= landing_time + INTERVAL 45 MINUTE
 AND ride.arrival_time <= stranded.departure_time - INTERVAL 45 MINUTE
GROUP BY ALL
