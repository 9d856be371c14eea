-- Departure, duration and arrival of each offered flight.
-- Uses: offered_flights
SELECT row_id, departure_time, duration_minutes, departure_time + to_minutes(duration_minutes) AS arrival_time,
       CASE WHEN duration_minutes < 0 THEN 'arrives_before_departure'
            WHEN duration_minutes IS NULL AND flight_time IS NOT NULL THEN 'bad_flight_time' END AS reason
FROM (
    SELECT row_id, flight_time, day + to_minutes(departure_minute) AS departure_time,
           CASE WHEN regexp_full_match(flight_time, '-?[0-9]{1,2}:[0-5][0-9]')
                THEN CAST(epoch(TRY_CAST(flight_time || ':00' AS INTERVAL)) / 60 AS INTEGER) END AS duration_minutes
    FROM offered_flights LEFT JOIN flight_schedules USING (flight_number)
)
