-- uses: route_carrier_counts
SELECT * EXCLUDE (pooled), CASE WHEN abs(z_score) > 1.96 THEN if(rate_a < rate_b, corp_a, corp_b) END AS better
FROM (
    SELECT
        departure_airport_code, arrival_airport_code, a.corp AS corp_a, b.corp AS corp_b,
        a.flights AS flights_a, b.flights AS flights_b, a.late_rate AS rate_a, b.late_rate AS rate_b,
        (a.late_flights + b.late_flights) / (a.flights + b.flights) AS pooled,
        (rate_a - rate_b) / nullif(sqrt(pooled * (1 - pooled) * (1 / flights_a + 1 / flights_b)), 0) AS z_score
    FROM route_carrier_counts a JOIN route_carrier_counts b USING (departure_airport_code, arrival_airport_code)
    WHERE a.corp < b.corp AND a.flights >= 5 AND b.flights >= 5
)
