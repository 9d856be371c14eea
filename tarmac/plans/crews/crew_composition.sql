-- Each flight's crew by role.
-- Uses: employee_roles
SELECT flight_code, count(*) FILTER (crew_role = 'captain') AS captains,
       count(*) FILTER (crew_role = 'first officer') AS first_officers,
       count(*) FILTER (crew_role = 'cabin crew') AS cabin_crew,
       count(flight_crew_id) - captains - first_officers - cabin_crew AS other_staff,
       CASE WHEN count(flight_crew_id) = 0 THEN 'no_crew'
            WHEN captains < 1 OR first_officers < 1 OR cabin_crew < 10 THEN 'short'
            WHEN captains > 1 OR first_officers > 1 OR cabin_crew > 10 OR other_staff > 0 THEN 'excess'
            ELSE 'complete' END AS verdict
FROM flights LEFT JOIN flight_crews USING (flight_code) LEFT JOIN employee_roles USING (employee_id)
GROUP BY flight_code
