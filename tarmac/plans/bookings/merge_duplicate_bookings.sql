-- What each group of bookings with one flight, time and payer loses by being merged.
WITH members AS (
    SELECT booking_number, min(booking_number) OVER same AS kept_booking, count(*) OVER same - 1 AS removed_bookings
    FROM bookings
    WHERE flight_code IS NOT NULL AND time_of_booking IS NOT NULL
      AND card_issued_by IS NOT NULL AND cardholders_name IS NOT NULL
    WINDOW same AS (PARTITION BY flight_code, time_of_booking, card_issued_by, cardholders_name)
)
SELECT kept_booking, removed_bookings, count(passengers.booking_number) AS rows_before,
       count(DISTINCT (person_name, person_id, seat_id, price_id))
           FILTER (passengers.booking_number IS NOT NULL) AS rows_after
FROM members LEFT JOIN passengers ON passengers.booking_number = members.booking_number
WHERE removed_bookings > 0
GROUP BY kept_booking, removed_bookings
