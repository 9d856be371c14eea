-- Every value of every stored table as text, one per row.
SELECT 'flight_schedules' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM flight_schedules)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'schedule_weekdays' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM schedule_weekdays)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'flights' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM flights)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'aircraft_seats' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM aircraft_seats)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'bookings' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM bookings)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'passengers' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM passengers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'employees' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM employees)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'flight_crews' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM flight_crews)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
