-- The lowest flight with each search's number and date, and how many there are.
SELECT matched.request_id, matched.flight_code, flights.aircraft_id, matched.match_count
FROM (
    SELECT request_id, min(flight_code) AS flight_code, count(flight_code) AS match_count
    FROM (SELECT DISTINCT * FROM seat_requests) LEFT JOIN flights USING (flight_number, flight_date)
    GROUP BY request_id
) AS matched
LEFT JOIN flights USING (flight_code)
