-- The roles that each timed flight has too few people for.
-- Uses: crew_composition, timed_flights
SELECT * FROM (
    SELECT flight_code, departure_time, arrival_time, unnest(['captain', 'first officer', 'cabin crew']) AS crew_role,
           unnest([1 - captains, 1 - first_officers, 10 - cabin_crew]) AS vacancies
    FROM crew_composition JOIN timed_flights USING (flight_code)
)
WHERE vacancies > 0
