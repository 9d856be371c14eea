-- The outcome of each statement of offered flights.
-- Uses: offered_flights
SELECT *,
       CASE WHEN reason IS NULL
            THEN CAST((SELECT coalesce(max(flight_code), 0) FROM flights)
                      + sum(row_count) OVER (PARTITION BY reason ORDER BY statement_id) - row_count + 1 AS BIGINT)
       END AS first_flight_code
FROM (
    SELECT statement_id, count(*) AS row_count,
           min(row_id) FILTER (reason IS NOT NULL) AS failed_row_id,
           arg_min(reason, row_id) FILTER (reason IS NOT NULL) AS reason
    FROM offered_flights
    GROUP BY statement_id
)
