-- The three payers with the most passenger rows on each route.
-- Uses: booking_parties, routed_flights
SELECT origin, destination,
       CAST(row_number() OVER (PARTITION BY origin, destination
                               ORDER BY sum(party) DESC, count(*) DESC, card_issued_by, cardholders_name)
            AS INTEGER) AS payer_rank,
       card_issued_by, cardholders_name, CAST(sum(party) AS BIGINT) AS passenger_rows, count(*) AS booking_count
FROM booking_parties JOIN routed_flights USING (flight_code)
WHERE card_issued_by IS NOT NULL AND cardholders_name IS NOT NULL
GROUP BY origin, destination, card_issued_by, cardholders_name
QUALIFY payer_rank <= 3
