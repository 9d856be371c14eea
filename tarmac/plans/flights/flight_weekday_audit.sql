-- Each stored flight's weekday beside those of its schedule.
SELECT flight_code, CAST(isodow(flight_date) AS INTEGER) AS flight_weekday,
       string_agg(weekday, ',' ORDER BY weekday) AS scheduled_weekdays,
       bool_or(weekday = isodow(flight_date)) AS on_schedule
FROM flights LEFT JOIN (SELECT DISTINCT * FROM schedule_weekdays) USING (flight_number)
GROUP BY flight_code, flight_date
