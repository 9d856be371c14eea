-- Bookings and passenger rows per flight after one undisturbed booking run.
-- Uses: book_round_trips_stream, round_trip_passenger_rows
WITH all_bookings AS (
    SELECT booking_number, flight_code, false AS new_booking FROM bookings
    UNION ALL
    SELECT booking_number, flight_code, true FROM book_round_trips_stream
), all_passengers AS (
    SELECT booking_number, false AS new_passenger FROM passengers
    UNION ALL
    SELECT booking_number, true FROM round_trip_passenger_rows
)
SELECT flight_code, count(DISTINCT booking_number) AS booking_count, count(new_passenger) AS passenger_rows,
       count(DISTINCT booking_number) FILTER (new_booking) AS new_bookings,
       count(*) FILTER (new_passenger) AS new_passenger_rows
FROM all_bookings LEFT JOIN all_passengers USING (booking_number)
WHERE flight_code IS NOT NULL
GROUP BY flight_code
