-- The values that have no parent row.
-- Uses: stored_values
WITH links (table_name, column_name, parent_table) AS (
    VALUES ('schedule_weekdays', 'flight_number', 'flight_schedules'),
           ('flights', 'flight_number', 'flight_schedules'),
           ('flights', 'aircraft_id', 'aircraft_seats'),
           ('bookings', 'flight_code', 'flights'),
           ('passengers', 'seat_id', 'aircraft_seats'),
           ('passengers', 'booking_number', 'bookings'),
           ('flight_crews', 'flight_code', 'flights'),
           ('flight_crews', 'employee_id', 'employees')
)
SELECT child.table_name, child.column_name, child.value AS missing_value, count(*) AS row_count
FROM stored_values AS child JOIN links USING (table_name, column_name)
ANTI JOIN stored_values AS parent
  ON parent.table_name = parent_table AND parent.column_name = child.column_name AND parent.value = child.value
WHERE child.value IS NOT NULL
GROUP BY ALL
