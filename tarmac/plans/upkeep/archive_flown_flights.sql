-- Where the rows of the four tables lie once the flights before the cutoff are archived.
WITH dated AS (
    SELECT 'flights' AS table_name, flight_code AS link, flight_date FROM flights
    UNION ALL
    SELECT 'bookings', flight_code, flight_date FROM bookings LEFT JOIN flights USING (flight_code)
    UNION ALL
    SELECT 'flight_crews', flight_code, flight_date FROM flight_crews LEFT JOIN flights USING (flight_code)
    UNION ALL
    SELECT 'passengers', booking_number, flight_date
    FROM passengers LEFT JOIN bookings USING (booking_number) LEFT JOIN flights USING (flight_code)
)
SELECT table_name, IF(flight_date < DATE '2024-03-18', strftime(flight_date, '%Y-%m'), 'live') AS place,
       count(*) AS row_count, count(DISTINCT link) AS link_count
FROM dated
GROUP BY ALL
