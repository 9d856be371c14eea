-- The verdict on each offered employee, and the ids of the accepted ones.
WITH formed AS (
    SELECT DISTINCT row_id, employee_id AS given,
           CASE WHEN first_name IS NULL OR last_name IS NULL OR salary IS NULL THEN 'not_null'
                WHEN length(first_name) > 35 OR length(last_name) > 35 OR length(position) > 45 THEN 'too_long'
           END AS fault
    FROM staff_inserts
    WHERE target_table = 'employees'
), verdicts AS (
    SELECT row_id, given,
           CASE WHEN fault IS NOT NULL OR given IS NULL THEN fault
                WHEN given IN (SELECT employee_id FROM employees)
                  OR row_number() OVER (PARTITION BY fault, given ORDER BY row_id) > 1 THEN 'primary_key' END AS reason
    FROM formed
), used AS (
    SELECT employee_id FROM employees UNION ALL SELECT given FROM verdicts WHERE reason IS NULL
)
SELECT row_id, reason,
       CASE WHEN reason IS NULL
            THEN coalesce(given, (SELECT coalesce(max(employee_id), 0) FROM used)
                                 + row_number() OVER (PARTITION BY reason, given ORDER BY row_id))
       END AS employee_id
FROM verdicts
