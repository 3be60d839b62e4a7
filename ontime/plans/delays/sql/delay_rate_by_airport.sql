-- uses: finished_flights
SELECT
    airport_code, direction, count(*) AS movements, count(*) FILTER (delay > 15) AS late_movements,
    avg((delay > 15)::INT) AS late_rate, avg(delay) AS mean_delay
FROM (
    SELECT departure_airport_code, 'departure', takeoff_delay FROM finished_flights
    UNION ALL SELECT arrival_airport_code, 'arrival', delay FROM finished_flights
) AS movements (airport_code, direction, delay)
WHERE airport_code IS NOT NULL AND delay IS NOT NULL
GROUP BY ALL
