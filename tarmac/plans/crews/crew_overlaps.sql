-- Every two flights of one employee that overlap.
-- Uses: crew_duties
SELECT DISTINCT employee_id, one.flight_code AS first_flight, other.flight_code AS second_flight,
       date_diff('minute', greatest(one.departure_time, other.departure_time),
                 least(one.arrival_time, other.arrival_time)) AS overlap_minutes
FROM crew_duties AS one JOIN crew_duties AS other USING (employee_id)
WHERE one.flight_code < other.flight_code
  AND one.departure_time < other.arrival_time AND other.departure_time < one.arrival_time
