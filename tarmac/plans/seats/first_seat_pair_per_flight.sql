-- The first allowed pair and the number of them, per flight and aisle mode.
-- Uses: adjacent_seat_pairs
SELECT flight_code, 0 AS query_mode, count(first_seat) AS pair_count,
       min(first_seat) AS first_seat, min(second_seat) AS second_seat
FROM flights LEFT JOIN adjacent_seat_pairs USING (flight_code)
GROUP BY flight_code
UNION ALL
SELECT flight_code, 1, count(first_seat), min(first_seat), min(second_seat)
FROM flights LEFT JOIN (SELECT * FROM adjacent_seat_pairs WHERE NOT crosses_aisle) USING (flight_code)
GROUP BY flight_code
