-- Each offered flight once, with its date read and the first reason against it.
SELECT *,
       CASE WHEN flight_date IS NOT NULL AND day IS NULL THEN 'bad_date'
            WHEN CAST(day AS TIMESTAMP) < submitted_at THEN 'past_date'
            WHEN NOT (SELECT bool_or(weekday = isodow(day)) FROM schedule_weekdays AS w
                      WHERE w.flight_number = offered.flight_number) THEN 'wrong_weekday'
       END AS reason
FROM (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND flight_date >= '0001'
                THEN TRY_CAST(flight_date AS DATE) END AS day
    FROM flight_inserts
) AS offered
