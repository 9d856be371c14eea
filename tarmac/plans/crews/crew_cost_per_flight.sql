-- The shares of monthly salaries that fall on each flight.
-- Uses: crew_duties, timed_flights
SELECT flight_code, count(cost) AS crew_count, coalesce(sum(cost), 0) AS crew_cost
FROM timed_flights
LEFT JOIN (
    SELECT flight_code,
           salary * minutes / sum(minutes) OVER (PARTITION BY employee_id, date_trunc('month', flight_date)) AS cost
    FROM crew_duties JOIN employees USING (employee_id)
) USING (flight_code)
GROUP BY flight_code
