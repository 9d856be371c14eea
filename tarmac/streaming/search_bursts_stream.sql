-- Runs of searches for one flight with no pause of more than 15 minutes.
WITH marked AS (
    SELECT *, requested_at > lag(requested_at) OVER in_order + INTERVAL 15 MINUTE AS starts_burst
    FROM (SELECT DISTINCT * FROM seat_requests)
    WHERE flight_number IS NOT NULL AND flight_date IS NOT NULL
    WINDOW in_order AS (PARTITION BY flight_number, flight_date ORDER BY requested_at)
), numbered AS (
    SELECT *,
           count(*) FILTER (starts_burst) OVER (PARTITION BY flight_number, flight_date ORDER BY requested_at) AS burst
    FROM marked
)
SELECT flight_number, flight_date, min(requested_at) AS burst_start, max(requested_at) AS burst_end,
       count(*) AS search_count, count(*) FILTER (query_mode = 1 OR query_mode IS NULL) AS strict_count
FROM numbered
GROUP BY flight_number, flight_date, burst
