-- The first fault of each offered flight, and the code, destination and times of the faultless ones.
-- Uses: offered_flights, check_flight_times
WITH judged AS (
    SELECT row_id, destination_airport, departure_time, arrival_time,
           CASE WHEN flight_number || flight_date || aircraft_id || flight_time IS NULL THEN 'missing_field'
                WHEN flight_number NOT IN (SELECT flight_number FROM flight_schedules) THEN 'unknown_number'
                WHEN offered.reason IS NOT NULL THEN offered.reason
                WHEN (aircraft_id IN (SELECT aircraft_id FROM aircraft_seats)) IS NOT TRUE THEN 'unknown_aircraft'
                ELSE timed.reason END AS reason
    FROM offered_flights AS offered
    JOIN check_flight_times AS timed USING (row_id)
    LEFT JOIN flight_schedules USING (flight_number)
)
SELECT row_id, reason,
       (SELECT coalesce(max(flight_code), 0) FROM flights) + row_number() OVER (ORDER BY row_id) AS flight_code,
       destination_airport, departure_time, arrival_time
FROM judged WHERE reason IS NULL
UNION ALL BY NAME
SELECT row_id, reason FROM judged WHERE reason IS NOT NULL
