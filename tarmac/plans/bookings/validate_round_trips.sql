-- The airports of both legs of each request, and whether they mirror each other.
SELECT DISTINCT request_id,
       there.originating_airport AS outbound_origin, there.destination_airport AS outbound_destination,
       back.originating_airport AS return_origin, back.destination_airport AS return_destination,
       CASE WHEN there.flight_number IS NULL OR back.flight_number IS NULL THEN 'unknown_flight'
            WHEN there.originating_airport = back.destination_airport
             AND there.destination_airport = back.originating_airport THEN NULL
            ELSE 'route_mismatch' END AS reason,
       second_flight.flight_date < first_flight.flight_date AS return_before_outbound
FROM booking_requests AS request
LEFT JOIN flights AS first_flight ON first_flight.flight_code = request.flight_code
LEFT JOIN flights AS second_flight ON second_flight.flight_code = request.return_code
LEFT JOIN flight_schedules AS there ON there.flight_number = first_flight.flight_number
LEFT JOIN flight_schedules AS back ON back.flight_number = second_flight.flight_number
