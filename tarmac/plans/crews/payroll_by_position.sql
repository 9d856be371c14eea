-- Staff numbers, pay and assignments per role.
-- Uses: employee_roles
SELECT crew_role, count(*) AS employee_count, CAST(sum(salary) AS BIGINT) AS total_salary, min(salary) AS min_salary,
       max(salary) AS max_salary, median(CAST(salary AS DOUBLE)) AS median_salary,
       CAST(sum(assignments) AS BIGINT) AS assignment_count, count(*) FILTER (assignments = 0) AS unassigned_count
FROM (
    SELECT CASE WHEN crew_role <> '' THEN crew_role ELSE 'unknown' END AS crew_role, salary,
           (SELECT count(*) FROM flight_crews AS c WHERE c.employee_id = e.employee_id) AS assignments
    FROM employee_roles AS e
)
GROUP BY crew_role
