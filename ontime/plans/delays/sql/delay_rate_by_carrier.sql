-- uses: timed_flights
SELECT
    corp, count(*) AS flights, sum(late)::BIGINT AS late_flights, avg(late) AS late_rate,
    avg(delay) AS mean_delay, avg(delay) FILTER (is_late) AS mean_late_delay
FROM timed_flights
GROUP BY corp
