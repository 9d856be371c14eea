-- Passenger rows per route and day before departure.
-- Uses: routed_flights
SELECT origin, destination, days_before, count(*) AS passenger_rows,
       CAST(sum(count(*)) OVER (PARTITION BY origin, destination ORDER BY days_before DESC) AS BIGINT) AS rows_so_far,
       rows_so_far / sum(count(*)) OVER (PARTITION BY origin, destination) AS share_so_far
FROM (
    SELECT origin, destination, CAST(flight_date - CAST(time_of_booking AS DATE) AS INTEGER) AS days_before
    FROM passengers JOIN bookings USING (booking_number) JOIN routed_flights USING (flight_code)
)
WHERE days_before IS NOT NULL
GROUP BY origin, destination, days_before
