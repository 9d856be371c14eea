-- Each travel document's dated flights, summed up.
-- Uses: flights_taken
SELECT person_id, count(*) AS flight_count, min(flight_date) AS first_date, max(flight_date) AS last_date,
       CAST(max(pause) AS INTEGER) AS longest_gap_days,
       first(destination_airport ORDER BY visits DESC, destination_airport) AS usual_destination
FROM (
    SELECT *, flight_date - lag(flight_date) OVER (PARTITION BY person_id ORDER BY flight_date) AS pause,
           count(destination_airport) OVER (PARTITION BY person_id, destination_airport) AS visits
    FROM flights_taken JOIN flights USING (flight_code) LEFT JOIN flight_schedules USING (flight_number)
    WHERE flight_date IS NOT NULL
)
GROUP BY person_id
