-- uses: timed_flights
WITH calendar AS (
    SELECT corp, unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS day FROM timed_flights GROUP BY corp
)
SELECT
    corp, day AS dt,
    count(*) FILTER (f.dt = day) AS flights,
    count(*) FILTER (f.dt = day AND is_late) AS late_flights,
    avg(late) FILTER (day - f.dt BETWEEN 0 AND 6) AS week_rate,
    avg(late) FILTER (day - f.dt BETWEEN 7 AND 13) AS previous_week_rate
FROM calendar JOIN timed_flights f USING (corp)
GROUP BY corp, day
