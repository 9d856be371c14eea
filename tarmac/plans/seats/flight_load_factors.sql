-- Capacity, bookings, passenger rows and held seats per flight.
-- Uses: booking_parties, vacant_seats
WITH counted AS (
    SELECT flight_code,
           (SELECT count(*) FROM aircraft_seats AS s WHERE s.aircraft_id = f.aircraft_id) AS capacity,
           (SELECT count(*) FROM bookings AS b WHERE b.flight_code = f.flight_code) AS booking_count,
           (SELECT coalesce(sum(party), 0) FROM booking_parties AS b WHERE b.flight_code = f.flight_code) AS parties,
           (SELECT count(*) FROM vacant_seats AS v WHERE v.flight_code = f.flight_code) AS vacant
    FROM flights AS f
)
SELECT flight_code, capacity, booking_count, CAST(parties AS BIGINT) AS passenger_rows, capacity - vacant AS seats_held,
       (capacity - vacant) / nullif(capacity, 0) AS load_factor
FROM counted
