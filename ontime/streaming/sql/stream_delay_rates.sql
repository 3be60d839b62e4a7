-- uses: timed_flights
SELECT corp, dt, count(*) AS flights, sum(late)::BIGINT AS late_flights, avg(late) AS late_rate, max(delay) AS max_delay
FROM timed_flights
GROUP BY ALL
