-- Searches without an answer, per flight number and week.
-- Uses: resolved_searches, first_seat_pair_per_flight, adjacent_seat_pairs
SELECT flight_number, CAST(date_trunc('week', flight_date) AS DATE) AS week_start, count(*) AS search_count,
       count(*) FILTER (pair_count = 0) AS unmet_count,
       count(*) FILTER (pair_count = 0 AND flight_code IN (SELECT flight_code FROM adjacent_seat_pairs))
           AS aisle_only_count
FROM resolved_searches JOIN first_seat_pair_per_flight USING (flight_code, query_mode)
GROUP BY flight_number, week_start
