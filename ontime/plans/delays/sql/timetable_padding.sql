-- uses: routed_flights
SELECT
    corp, flight_no, departure_airport_code, arrival_airport_code, count(*) AS flights, avg(late) AS late_rate,
    list(delay ORDER BY delay)[(85 * count(*) + 99) // 100] - 15 AS minutes_to_add
FROM routed_flights
WHERE flight_no IS NOT NULL
GROUP BY ALL
HAVING flights >= 10 AND minutes_to_add > 0
