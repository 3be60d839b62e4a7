-- uses: routed_flights
SELECT
    corp, count(*) AS flights, sum(late)::BIGINT AS late_flights, count(*) FILTER (carriers > 1) AS shared_flights,
    sum(route_rate) AS expected_late, sum(late) / nullif(sum(route_rate), 0) AS late_ratio
FROM (
    SELECT corp, late, avg(late) OVER route AS route_rate, count(DISTINCT corp) OVER route AS carriers
    FROM routed_flights
    WINDOW route AS (PARTITION BY departure_airport_code, arrival_airport_code)
)
GROUP BY corp
