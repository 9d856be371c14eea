-- The booking requests that follow each search for their outbound flight within 30 minutes.
-- Uses: resolved_searches
SELECT DISTINCT resolved_searches.request_id AS search_id, booking_requests.request_id AS booking_request_id,
       flight_code,
       date_diff('microsecond', requested_at, time_of_booking) // 1000000 AS wait_seconds
FROM resolved_searches JOIN booking_requests USING (flight_code)
WHERE time_of_booking BETWEEN requested_at AND requested_at + INTERVAL 30 MINUTE
