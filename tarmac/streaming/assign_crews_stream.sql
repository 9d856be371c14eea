-- The verdict on each offered crew row when given ids are ignored.
SELECT row_id, reason,
       CASE WHEN reason IS NULL
            THEN (SELECT coalesce(max(flight_crew_id), 0) FROM flight_crews)
                 + row_number() OVER (PARTITION BY reason ORDER BY row_id)
       END AS flight_crew_id
FROM (
    SELECT row_id,
           CASE WHEN flight_code IS NULL OR employee_id IS NULL THEN 'not_null'
                WHEN flight_code NOT IN (SELECT flight_code FROM flights)
                  OR employee_id NOT IN (SELECT employee_id FROM employees) THEN 'foreign_key'
                WHEN [flight_code, employee_id] IN (SELECT [flight_code, employee_id] FROM flight_crews)
                  OR row_id > min(row_id) OVER (PARTITION BY flight_code, employee_id) THEN 'unique' END AS reason
    FROM (SELECT DISTINCT * FROM staff_inserts WHERE target_table = 'flight_crews')
)
