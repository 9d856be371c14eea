-- The flight table after the latest admissible filing of each number and date is merged in.
-- Uses: offered_flights
WITH winners AS (
    SELECT *, (SELECT min(flight_code) FROM flights AS f
               WHERE f.flight_number = o.flight_number AND f.flight_date = o.day) AS target
    FROM offered_flights AS o
    WHERE reason IS NULL AND day IS NOT NULL AND flight_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY flight_number, day ORDER BY submitted_at DESC, row_id DESC) = 1
)
SELECT *, 'kept' AS merge_action FROM flights ANTI JOIN winners ON flight_code = target
UNION ALL
SELECT target, day, flight_number, aircraft_id, flight_time, 'updated' FROM winners WHERE target IS NOT NULL
UNION ALL
SELECT (SELECT coalesce(max(flight_code), 0) FROM flights) + row_number() OVER (ORDER BY row_id),
       day, flight_number, aircraft_id, flight_time, 'inserted'
FROM winners WHERE target IS NULL
