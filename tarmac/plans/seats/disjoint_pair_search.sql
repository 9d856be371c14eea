-- Each flight's first pair, beside the first among its 1st and 2nd vacant seat, 3rd and 4th, and so on.
-- Uses: vacant_seats, adjacent_seat_pairs
SELECT flight_code, min(first_seat) FILTER (place & 1 = 1) AS disjoint_first_seat,
       min(first_seat) AS sliding_first_seat,
       CASE WHEN disjoint_first_seat = sliding_first_seat THEN 'same'
            WHEN disjoint_first_seat > sliding_first_seat THEN 'later'
            WHEN sliding_first_seat IS NOT NULL THEN 'missed'
            ELSE 'none' END AS verdict
FROM flights
LEFT JOIN adjacent_seat_pairs USING (flight_code)
LEFT JOIN (
    SELECT flight_code, seat_id AS first_seat, row_number() OVER (PARTITION BY flight_code ORDER BY seat_id) AS place
    FROM vacant_seats
) USING (flight_code, first_seat)
GROUP BY flight_code
