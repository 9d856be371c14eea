-- Vacant seats with consecutive ids in one row.
-- Uses: vacant_seats
SELECT flight_code, one.seat_id AS first_seat, other.seat_id AS second_seat, seat_row,
       (one.seat_placement = 'a' AND other.seat_placement = 'a') IS TRUE AS crosses_aisle
FROM vacant_seats AS one JOIN vacant_seats AS other USING (flight_code, seat_row)
WHERE other.seat_id = CAST(one.seat_id AS HUGEINT) + 1
