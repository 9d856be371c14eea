-- What is filed under each flight date after both loads, and whether a row has come to that date or left it.
-- Uses: admit_flights, book_round_trips, expand_booking_legs, round_trip_passenger_rows
WITH all_flights AS (
    SELECT flight_code, flight_date, false AS new_flight FROM flights
    UNION ALL
    SELECT flight_code, flight_date, true FROM admit_flights WHERE reason IS NULL
), all_bookings AS (
    SELECT booking_number, flight_code, false AS new_booking FROM bookings
    UNION ALL
    SELECT outbound_booking + leg, flight_code, true
    FROM book_round_trips JOIN expand_booking_legs USING (request_id)
    WHERE reason IS NULL
), all_passengers AS (
    SELECT booking_number, false AS new_passenger FROM passengers
    UNION ALL
    SELECT booking_number, true FROM round_trip_passenger_rows
), filed AS (
    SELECT *, NOT is_new AND has_new_parent AND flight_date IS NOT NULL AS has_moved
    FROM (
        SELECT flight_date, 1 AS flight, new_flight AS is_new, false AS has_new_parent FROM all_flights
        UNION ALL BY NAME
        SELECT flight_date, 1 AS booking, new_booking AS is_new, new_flight AS has_new_parent
        FROM all_bookings LEFT JOIN all_flights USING (flight_code)
        UNION ALL BY NAME
        SELECT flight_date, 1 AS passenger, new_passenger AS is_new, new_booking OR new_flight AS has_new_parent
        FROM all_passengers LEFT JOIN all_bookings USING (booking_number) LEFT JOIN all_flights USING (flight_code)
    )
)
SELECT flight_date, count(flight) AS flight_count, count(booking) AS booking_count, count(passenger) AS passenger_rows,
       bool_or(is_new OR has_moved) OR (flight_date IS NULL AND EXISTS (FROM filed WHERE has_moved)) AS rewritten
FROM filed
GROUP BY flight_date
