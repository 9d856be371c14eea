-- The flights whose schedule names both airports.
-- Uses: flight_routes
SELECT flight_code, flight_date, originating_airport AS origin, destination_airport AS destination
FROM flight_routes
WHERE originating_airport IS NOT NULL AND destination_airport IS NOT NULL
