-- Each seat search once, with its flight and its mode reduced to 0 or 1.
-- Uses: resolve_flights
SELECT DISTINCT request_id, flight_number, flight_date, requested_at, flight_code,
       CASE WHEN query_mode <> 1 THEN 0 ELSE 1 END AS query_mode
FROM seat_requests JOIN resolve_flights USING (request_id)
