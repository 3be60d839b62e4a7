-- uses: routed_flights
SELECT
    corp, departure_airport_code, arrival_airport_code, threshold, count(*) AS flights,
    count(*) FILTER (delay >= threshold) AS long_delays, avg((delay >= threshold)::INT) AS long_rate,
    avg(delay - threshold) FILTER (delay >= threshold) AS mean_excess
FROM (SELECT *, unnest([60, 120, 240]) AS threshold FROM routed_flights)
GROUP BY ALL
