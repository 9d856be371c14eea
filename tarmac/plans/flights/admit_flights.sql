-- The verdict on each offered flight, and the codes of the admitted ones.
-- Uses: offered_flights
SELECT row_id, day AS flight_date, reason,
       CASE WHEN reason <> 'bad_date' THEN '45000' END AS sqlstate,
       CASE reason WHEN 'past_date' THEN 'Cannot register flight with past date '
                   WHEN 'wrong_weekday' THEN 'Cannot register flight with incorrect weekday '
       END || offered_flights.flight_date AS message,
       CASE WHEN reason IS NULL
            THEN (SELECT coalesce(max(flight_code), 0) FROM flights)
                 + row_number() OVER (PARTITION BY reason ORDER BY row_id)
       END AS flight_code
FROM offered_flights
