-- What is filed under each flight date, and how that date's searches fare.
-- Uses: find_filed_seat_pairs
SELECT flight_date, count(flight) AS flight_count, count(booking) AS booking_count, count(passenger) AS passenger_rows,
       count(request_id) AS search_count, count(first_seat) AS found_count
FROM (
    SELECT flight_date, 1 AS flight FROM flights
    UNION ALL BY NAME
    SELECT flight_date, 1 AS booking FROM bookings LEFT JOIN flights USING (flight_code)
    UNION ALL BY NAME
    SELECT flight_date, 1 AS passenger
    FROM passengers LEFT JOIN bookings USING (booking_number) LEFT JOIN flights USING (flight_code)
    UNION ALL BY NAME
    SELECT flight_date, request_id, first_seat FROM find_filed_seat_pairs
)
GROUP BY flight_date
