-- Every passenger row with its place in one overall order.
SELECT row_number() OVER (ORDER BY person_id NULLS FIRST, booking_number NULLS FIRST, seat_id NULLS FIRST,
                                   person_name NULLS FIRST, price_id NULLS FIRST) AS passenger_key,
       person_name, person_id, seat_id, price_id, booking_number
FROM passengers
