-- Cardholder names that differ only in case, spacing or Unicode form.
SELECT regexp_replace(trim(lower(nfc_normalize(cardholders_name)), ' '), ' +', ' ', 'g') AS payer_key,
       count(*) AS spelling_count, CAST(sum(uses) AS BIGINT) AS booking_count,
       first(cardholders_name ORDER BY uses DESC, cardholders_name) AS usual_spelling, max(uses) AS usual_count
FROM (SELECT cardholders_name, count(*) AS uses FROM bookings WHERE cardholders_name IS NOT NULL GROUP BY ALL)
GROUP BY payer_key
HAVING count(*) > 1
