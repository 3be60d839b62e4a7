-- uses: route_carrier_counts
SELECT
    *,
    1 + count(*) OVER rivals AS route_carriers,
    sum(late_flights) OVER rivals / sum(flights) OVER rivals AS others_late_rate
FROM route_carrier_counts
WINDOW rivals AS (
    PARTITION BY departure_airport_code, arrival_airport_code
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
