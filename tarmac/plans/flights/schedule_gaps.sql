-- The scheduled dates of the season that do not have exactly one flight.
SELECT flight_number, flight_date, count(flight_code) AS flight_count,
       CASE count(flight_code) WHEN 0 THEN 'missing' ELSE 'repeated' END AS finding
FROM (
    SELECT DISTINCT flight_number, CAST(day AS DATE) AS flight_date
    FROM schedule_weekdays
    JOIN generate_series(DATE '2024-01-15', DATE '2024-04-07', INTERVAL 1 DAY) AS season(day) ON isodow(day) = weekday
)
LEFT JOIN flights USING (flight_number, flight_date)
GROUP BY flight_number, flight_date
HAVING count(flight_code) <> 1
