-- uses: timed_flights
SELECT
    corp, count(*) AS flights, min(delay) AS min_delay, quantile_cont(delay, 0.5) AS p50,
    quantile_cont(delay, 0.9) AS p90, quantile_cont(delay, 0.99) AS p99, max(delay) AS max_delay
FROM timed_flights
GROUP BY corp
