-- The vacant seats and the first pair that each search saw at its own time.
-- Uses: resolved_searches
WITH cabins AS (
    SELECT flight_code, seat_id, seat_row, seat_placement, coalesce(taken_at, TIMESTAMP 'infinity') AS taken_at
    FROM flights JOIN aircraft_seats USING (aircraft_id)
    LEFT JOIN (
        SELECT flight_code, seat_id, min(coalesce(time_of_booking, TIMESTAMP '-infinity')) AS taken_at
        FROM passengers JOIN bookings USING (booking_number)
        GROUP BY flight_code, seat_id
    ) USING (flight_code, seat_id)
), neighboured AS (
    SELECT one.*, other.taken_at AS next_taken_at,
           (one.seat_placement = 'a' AND other.seat_placement = 'a') IS TRUE AS crosses_aisle
    FROM cabins AS one
    LEFT JOIN cabins AS other
      ON other.flight_code = one.flight_code AND other.seat_row = one.seat_row
     AND other.seat_id = CAST(one.seat_id AS HUGEINT) + 1
)
SELECT request_id, flight_code, count(*) FILTER (taken_at > requested_at) AS vacant_count,
       min(seat_id) FILTER (taken_at > requested_at AND next_taken_at > requested_at
                            AND (query_mode = 0 OR NOT crosses_aisle)) AS first_seat
FROM resolved_searches LEFT JOIN neighboured USING (flight_code)
GROUP BY request_id, flight_code
