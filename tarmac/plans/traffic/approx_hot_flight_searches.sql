-- The flight numbers and dates with more than 0.1% of the searches.
SELECT flight_number, flight_date, count(DISTINCT request_id) AS search_count
FROM seat_requests
WHERE flight_number IS NOT NULL AND flight_date IS NOT NULL
GROUP BY flight_number, flight_date
QUALIFY 1000 * search_count > sum(search_count) OVER ()
