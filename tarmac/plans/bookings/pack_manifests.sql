-- Each booking's packable passenger rows as one text.
SELECT booking_number, coalesce(string_agg(record, '|' ORDER BY seat_id, record), '') AS manifest,
       count(record) AS packed_rows, count(listed) - count(record) AS skipped_rows
FROM bookings
LEFT JOIN (
    SELECT booking_number, seat_id, true AS listed,
           CASE WHEN NOT regexp_matches(person_name || person_id, '[,|]')
                THEN person_name || ',' || person_id || ',' || seat_id || ',' || price_id END AS record
    FROM passengers
) USING (booking_number)
GROUP BY booking_number
