-- The longest chains of vacant pairs, per flight and aisle mode.
-- Uses: adjacent_seat_pairs
WITH links AS (
    SELECT *, 0 AS query_mode FROM adjacent_seat_pairs
    UNION ALL
    SELECT *, 1 FROM adjacent_seat_pairs WHERE NOT crosses_aisle
), chained AS (
    SELECT *, second_seat - row_number() OVER (PARTITION BY flight_code, query_mode ORDER BY first_seat) AS chain
    FROM links
)
SELECT flight_code, query_mode, min(first_seat) AS first_seat, max(second_seat) AS last_seat, seat_row,
       count(*) + 1 AS seat_count
FROM chained
GROUP BY flight_code, query_mode, seat_row, chain
