-- Rows, nulls and different values of every stored column.
-- Uses: stored_values
WITH declared AS (
    SELECT DISTINCT table_name, column_name
    FROM information_schema.columns
    WHERE table_name IN ('flight_schedules', 'schedule_weekdays', 'flights', 'aircraft_seats',
                         'bookings', 'passengers', 'employees', 'flight_crews')
)
SELECT table_name, column_name, count(stored_values.column_name) AS row_count,
       count(stored_values.column_name) - count(value) AS null_count, count(DISTINCT value) AS distinct_count
FROM declared LEFT JOIN stored_values USING (table_name, column_name)
GROUP BY table_name, column_name
