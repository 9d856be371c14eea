-- The two legs of each request.
SELECT request_id, 0 AS leg, flight_code, time_of_booking, card_issued_by, cardholders_name FROM booking_requests
UNION
SELECT request_id, 1, return_code, time_of_booking, card_issued_by, cardholders_name FROM booking_requests
