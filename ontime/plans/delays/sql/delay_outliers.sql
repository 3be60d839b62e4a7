-- uses: routed_flights
SELECT
    *,
    median(abs(delay - route_median)) OVER (PARTITION BY departure_airport_code, arrival_airport_code) AS route_spread,
    (delay - route_median) / greatest(route_spread, 1) AS score
FROM (
    SELECT link, corp, departure_airport_code, arrival_airport_code, delay, median(delay) OVER route AS route_median
    FROM routed_flights
    WINDOW route AS (PARTITION BY departure_airport_code, arrival_airport_code)
    QUALIFY count(*) OVER route >= 10
)
QUALIFY abs(score) > 5
