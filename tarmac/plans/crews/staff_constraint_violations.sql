-- Every rule that each offered staff row breaks.
WITH offered AS (
    SELECT DISTINCT * FROM staff_inserts
), rules AS (
    SELECT row_id, unnest([
               ('not_null', 'first_name', first_name IS NULL),
               ('not_null', 'last_name', last_name IS NULL),
               ('not_null', 'salary', salary IS NULL),
               ('too_long', 'first_name', length(first_name) > 35),
               ('too_long', 'last_name', length(last_name) > 35),
               ('too_long', 'position', length(position) > 45),
               ('primary_key', 'employee_id', employee_id IS NOT NULL AND (
                    employee_id IN (SELECT employee_id FROM employees)
                    OR row_id > min(row_id) OVER (PARTITION BY employee_id)))
           ]) AS outcome
    FROM offered
    WHERE target_table = 'employees'
    UNION ALL
    SELECT row_id, unnest([
               ('not_null', 'flight_code', flight_code IS NULL),
               ('not_null', 'employee_id', employee_id IS NULL),
               ('foreign_key', 'flight_code',
                    flight_code IS NOT NULL AND flight_code NOT IN (SELECT flight_code FROM flights)),
               ('foreign_key', 'employee_id',
                    employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees)),
               ('primary_key', 'flight_crew_id', flight_crew_id IS NOT NULL AND (
                    flight_crew_id IN (SELECT flight_crew_id FROM flight_crews)
                    OR row_id > min(row_id) OVER (PARTITION BY flight_crew_id))),
               ('unique', 'flight_code,employee_id', flight_code IS NOT NULL AND employee_id IS NOT NULL AND (
                    [flight_code, employee_id] IN (SELECT [flight_code, employee_id] FROM flight_crews)
                    OR row_id > min(row_id) OVER (PARTITION BY flight_code, employee_id)))
           ])
    FROM offered
    WHERE target_table = 'flight_crews'
)
SELECT row_id, outcome[1] AS violation, outcome[2] AS column_name FROM rules WHERE outcome[3]
