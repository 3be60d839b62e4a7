-- uses: finished_flights, flight_info_utc
WITH minutes_aloft AS (
    SELECT corp, unnest(range(departure_actual_utc, arrival_actual_utc, INTERVAL 1 MINUTE)) AS minute
    FROM flight_info_utc
    WHERE record_id IN (SELECT record_id FROM finished_flights)
        AND date_diff('minute', departure_actual_utc, arrival_actual_utc) BETWEEN 1 AND 1440
)
SELECT
    corp, minute::DATE AS utc_day, max(flights) AS peak_flights,
    first(minute ORDER BY flights DESC, minute) AS peak_at, sum(flights)::BIGINT AS airborne_minutes
FROM (SELECT corp, minute, count(*) AS flights FROM minutes_aloft GROUP BY ALL)
GROUP BY ALL
