-- The onward flights that leave 45 to 360 minutes after each arrival.
-- Uses: timed_flights
WITH routed AS (SELECT * FROM timed_flights WHERE origin IS NOT NULL AND destination IS NOT NULL)
SELECT inbound.flight_code, count(onward.flight_code) AS connection_count,
       count(DISTINCT onward.destination) AS destination_count,
       first(onward.flight_code ORDER BY onward.departure_time, onward.flight_code) AS first_connection
FROM routed AS inbound
LEFT JOIN routed AS onward
  ON onward.origin = inbound.destination AND onward.destination <> inbound.origin
 AND onward.departure_time >= inbound.arrival_time + INTERVAL 45 MINUTE
 AND onward.departure_time <= inbound.arrival_time + INTERVAL 360 MINUTE
GROUP BY inbound.flight_code
