-- The later flights back that have a pair on one side of the aisle.
-- Uses: timed_flights, adjacent_seat_pairs
SELECT outbound.flight_code, count(back.flight_code) AS option_count,
       first(back.flight_code ORDER BY back.departure_time, back.flight_code) AS return_code,
       min(date_diff('minute', outbound.arrival_time, back.departure_time)) AS wait_minutes
FROM timed_flights AS outbound
LEFT JOIN (
    SELECT * FROM timed_flights
    WHERE flight_code IN (SELECT flight_code FROM adjacent_seat_pairs WHERE NOT crosses_aisle)
) AS back
  ON back.origin = outbound.destination AND back.destination = outbound.origin
 AND back.departure_time >= outbound.arrival_time
GROUP BY outbound.flight_code
