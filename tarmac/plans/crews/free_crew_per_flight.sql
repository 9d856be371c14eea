-- For each shortage, the employees of that role with no duty at the time.
-- Uses: crew_shortages, crew_duties, employee_roles
WITH busy AS (
    SELECT shortage.flight_code, duty.employee_id
    FROM crew_shortages AS shortage
    JOIN crew_duties AS duty
      ON duty.departure_time < shortage.arrival_time AND shortage.departure_time < duty.arrival_time
), available AS (
    SELECT flight_code, crew_role, employee_id, salary
    FROM crew_shortages JOIN employee_roles USING (crew_role) ANTI JOIN busy USING (flight_code, employee_id)
)
SELECT flight_code, crew_role, vacancies, count(employee_id) AS free_count,
       first(employee_id ORDER BY salary, employee_id) AS cheapest_employee
FROM crew_shortages LEFT JOIN available USING (flight_code, crew_role)
GROUP BY flight_code, crew_role, vacancies
