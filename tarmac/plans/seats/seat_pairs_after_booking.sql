-- Each flight's pairs before and after the accepted requests take their seats.
-- Uses: adjacent_seat_pairs, book_round_trips, seats_requested
WITH taken AS (
    SELECT flight_code, seat_id FROM seats_requested JOIN book_round_trips USING (request_id) WHERE reason IS NULL
), judged AS (
    SELECT *, EXISTS (SELECT * FROM taken WHERE taken.flight_code = pair.flight_code
                                            AND seat_id BETWEEN first_seat AND second_seat) AS broken
    FROM adjacent_seat_pairs AS pair
)
SELECT flight_code, count(first_seat) AS pairs_before, count(first_seat) FILTER (NOT broken) AS pairs_after
FROM flights LEFT JOIN judged USING (flight_code)
GROUP BY flight_code
