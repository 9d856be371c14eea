-- Each employee's duties in order, with the rest before and the last week's minutes.
-- Uses: crew_duties
SELECT employee_id, flight_code, row_number() OVER roster AS duty_number, departure_time, arrival_time,
       date_diff('minute', max(arrival_time) OVER (roster ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                 departure_time) AS rest_minutes,
       CAST(sum(minutes) OVER (PARTITION BY employee_id ORDER BY departure_time
                               RANGE INTERVAL '167 hours 59 minutes' PRECEDING) AS BIGINT) AS minutes_7_days
FROM crew_duties
WINDOW roster AS (PARTITION BY employee_id ORDER BY departure_time, flight_code, flight_crew_id)
