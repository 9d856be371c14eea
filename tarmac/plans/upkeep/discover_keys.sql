-- Every set of columns of every table is counted, and the smallest exact and near keys are kept.
WITH listed (table_name, names, cells) AS (
    SELECT 'flight_schedules', ['departure_minute', 'destination_airport', 'flight_number', 'originating_airport'],
           [departure_minute::TEXT, destination_airport, flight_number, originating_airport]
    FROM flight_schedules
    UNION ALL
    SELECT 'schedule_weekdays', ['flight_number', 'weekday'],
           [flight_number, weekday::TEXT]
    FROM schedule_weekdays
    UNION ALL
    SELECT 'flights', ['aircraft_id', 'flight_code', 'flight_date', 'flight_number', 'flight_time'],
           [aircraft_id, flight_code::TEXT, flight_date::TEXT, flight_number, flight_time]
    FROM flights
    UNION ALL
    SELECT 'aircraft_seats', ['aircraft_id', 'seat_id', 'seat_placement', 'seat_row'],
           [aircraft_id, seat_id::TEXT, seat_placement, seat_row::TEXT]
    FROM aircraft_seats
    UNION ALL
    SELECT 'bookings', ['booking_number', 'card_issued_by', 'cardholders_name', 'flight_code', 'time_of_booking'],
           [booking_number::TEXT, card_issued_by, cardholders_name, flight_code::TEXT, time_of_booking::TEXT]
    FROM bookings
    UNION ALL
    SELECT 'passengers', ['booking_number', 'person_id', 'person_name', 'price_id', 'seat_id'],
           [booking_number::TEXT, person_id, person_name, price_id::TEXT, seat_id::TEXT]
    FROM passengers
    UNION ALL
    SELECT 'employees', ['employee_id', 'first_name', 'last_name', 'position', 'salary'],
           [employee_id::TEXT, first_name, last_name, position, salary::TEXT]
    FROM employees
    UNION ALL
    SELECT 'flight_crews', ['employee_id', 'flight_code', 'flight_crew_id'],
           [employee_id::TEXT, flight_code::TEXT, flight_crew_id::TEXT]
    FROM flight_crews
), projected AS (
    SELECT table_name, mask, list_filter(names, lambda name, place: (mask >> (place - 1)) & 1 = 1) AS chosen,
           list_filter(cells, lambda cell, place: (mask >> (place - 1)) & 1 = 1) AS own
    FROM listed JOIN range(1, 32) AS masks (mask) ON mask < (1 << len(names))
), counted AS (
    SELECT table_name, mask, array_to_string(chosen, ',') AS column_names, count(*) AS row_count,
           count(*) FILTER (list_count(own) < len(own)) AS null_rows,
           row_count - null_rows - count(DISTINCT own) FILTER (list_count(own) = len(own)) AS excess_rows
    FROM projected
    GROUP BY 1, 2, 3
), judged AS (
    SELECT *, CASE WHEN excess_rows = 0 THEN 'exact' ELSE 'near' END AS kind
    FROM counted
    WHERE 20 * excess_rows <= row_count
)
SELECT table_name, column_names, kind, row_count, null_rows, excess_rows, excess_rows / row_count AS violation_rate
FROM judged
WHERE NOT EXISTS (
    FROM judged AS part
    WHERE part.table_name = judged.table_name AND part.kind = judged.kind
      AND part.mask < judged.mask AND part.mask & judged.mask = part.mask
)
