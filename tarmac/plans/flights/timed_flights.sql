-- The flights with a known departure and a positive duration.
SELECT *, departure_time + to_minutes(minutes) AS arrival_time
FROM (
    SELECT flight_code, flight_date, aircraft_id, originating_airport AS origin, destination_airport AS destination,
           flight_date + to_minutes(departure_minute) AS departure_time,
           TRY_CAST(split_part(flight_time, ':', 1) AS BIGINT) * 60
               + TRY_CAST(split_part(flight_time, ':', 2) AS BIGINT) AS minutes
    FROM flights JOIN flight_schedules USING (flight_number)
    WHERE regexp_full_match(flight_time, '[0-9]{1,2}:[0-5][0-9]')
)
WHERE departure_time IS NOT NULL AND minutes > 0
