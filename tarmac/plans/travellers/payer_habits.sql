-- How often, for how many and how early each payer books.
-- Uses: booking_parties
SELECT card_issued_by, cardholders_name, count(*) AS booking_count, avg(party) AS mean_party,
       avg(flight_date - CAST(time_of_booking AS DATE)) AS mean_lead_days
FROM booking_parties JOIN flights USING (flight_code)
WHERE card_issued_by IS NOT NULL AND cardholders_name IS NOT NULL
  AND time_of_booking IS NOT NULL AND flight_date IS NOT NULL
GROUP BY card_issued_by, cardholders_name
