-- uses: routed_flights
SELECT
    departure_airport_code, arrival_airport_code, corp,
    count(*) AS flights, sum(late)::BIGINT AS late_flights, avg(late) AS late_rate
FROM routed_flights
GROUP BY ALL
