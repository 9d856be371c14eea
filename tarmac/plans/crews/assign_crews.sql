-- The verdict on each offered crew row, and the ids of the accepted ones.
WITH formed AS (
    SELECT DISTINCT row_id, flight_crew_id AS given, flight_code, employee_id,
           CASE WHEN flight_code IS NULL OR employee_id IS NULL THEN 'not_null'
                WHEN flight_code NOT IN (SELECT flight_code FROM flights)
                  OR employee_id NOT IN (SELECT employee_id FROM employees) THEN 'foreign_key' END AS fault
    FROM staff_inserts
    WHERE target_table = 'flight_crews'
), keyed AS (
    SELECT * REPLACE (
           CASE WHEN fault IS NOT NULL OR given IS NULL THEN fault
                WHEN given IN (SELECT flight_crew_id FROM flight_crews)
                  OR row_number() OVER (PARTITION BY fault, given ORDER BY row_id) > 1 THEN 'primary_key' END AS fault)
    FROM formed
), verdicts AS (
    SELECT *,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN [flight_code, employee_id] IN (SELECT [flight_code, employee_id] FROM flight_crews)
                  OR row_number() OVER (PARTITION BY fault, flight_code, employee_id ORDER BY row_id) > 1 THEN 'unique'
           END AS reason
    FROM keyed
), used AS (
    SELECT flight_crew_id FROM flight_crews UNION ALL SELECT given FROM verdicts WHERE reason IS NULL
), added AS (
    SELECT row_id, flight_code, employee_id,
           coalesce(given, (SELECT coalesce(max(flight_crew_id), 0) FROM used)
                           + row_number() OVER (PARTITION BY given ORDER BY row_id)) AS flight_crew_id
    FROM verdicts
    WHERE reason IS NULL
)
SELECT row_id, reason, flight_crew_id FROM verdicts LEFT JOIN added USING (row_id)
