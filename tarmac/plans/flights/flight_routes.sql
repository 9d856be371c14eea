-- Every flight that has a schedule, with that schedule's airports.
SELECT flight_code, flight_number, flight_date, originating_airport, destination_airport
FROM flights JOIN flight_schedules USING (flight_number)
