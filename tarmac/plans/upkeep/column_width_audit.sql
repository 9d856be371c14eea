-- Stored text against its declared widths.
-- Uses: stored_values
WITH declared (table_name, column_name, declared_width) AS (
    VALUES ('flight_schedules', 'flight_number', 5),
           ('flight_schedules', 'originating_airport', 3),
           ('flight_schedules', 'destination_airport', 3),
           ('flights', 'flight_number', 5),
           ('aircraft_seats', 'seat_placement', 15),
           ('bookings', 'card_issued_by', 35),
           ('bookings', 'cardholders_name', 55),
           ('passengers', 'person_name', 75),
           ('passengers', 'person_id', 35),
           ('employees', 'first_name', 35),
           ('employees', 'last_name', 35),
           ('employees', 'position', 45)
)
SELECT table_name, column_name, declared_width, count(stored_values.column_name) - count(value) AS null_count,
       count(*) FILTER (length(value) > declared_width) AS too_long_count,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM declared LEFT JOIN stored_values USING (table_name, column_name)
GROUP BY table_name, column_name, declared_width
