-- Traffic by route and month, with subtotals.
-- Uses: routed_flights
SELECT ['route_month', 'route', 'origin', 'total'][bit_count(grouping(origin, destination, month_start)) + 1] AS grain,
       origin, destination, month_start, count(DISTINCT flight_code) AS flight_count,
       count(DISTINCT bookings.booking_number) AS booking_count, count(passengers.booking_number) AS passenger_rows,
       count(DISTINCT person_id) AS traveller_count
FROM (SELECT *, CAST(date_trunc('month', flight_date) AS DATE) AS month_start FROM routed_flights)
LEFT JOIN bookings USING (flight_code)
LEFT JOIN passengers ON passengers.booking_number = bookings.booking_number
WHERE flight_date IS NOT NULL
GROUP BY ROLLUP (origin, destination, month_start)
HAVING count(*) > 0
