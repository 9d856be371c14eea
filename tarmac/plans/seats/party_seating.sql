-- Into how many blocks the seats of each booking fall.
WITH party AS (
    SELECT DISTINCT booking_number, seat_id, seat_row, seat_placement
    FROM passengers JOIN bookings USING (booking_number) JOIN flights USING (flight_code)
    JOIN aircraft_seats USING (seat_id, aircraft_id)
), compared AS (
    SELECT booking_number,
           lag(seat_id) OVER seats + 1 = seat_id AND lag(seat_row) OVER seats = seat_row AS follows,
           (lag(seat_placement) OVER seats = 'a' AND seat_placement = 'a') IS TRUE AS crosses_aisle
    FROM party
    WINDOW seats AS (PARTITION BY booking_number ORDER BY seat_id)
)
SELECT booking_number, count(*) AS seat_count, count(*) FILTER (follows IS NOT TRUE) AS block_count,
       count(*) FILTER (follows IS NOT TRUE OR crosses_aisle) AS strict_block_count,
       CASE WHEN block_count > 1 THEN 'split'
            WHEN strict_block_count > 1 THEN 'across_aisle'
            ELSE 'together' END AS seating
FROM compared
GROUP BY booking_number
HAVING count(*) > 1
