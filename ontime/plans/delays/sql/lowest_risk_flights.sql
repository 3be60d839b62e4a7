-- uses: routed_flights
SELECT
    departure_airport_code, arrival_airport_code,
    row_number() OVER (
        PARTITION BY departure_airport_code, arrival_airport_code
        ORDER BY sum(late) / count(*), count(*) DESC, corp, flight_no
    )::INT AS place,
    corp, flight_no, count(*) AS flights, sum(late)::BIGINT AS late_flights, avg(late) AS late_rate
FROM routed_flights
WHERE flight_no IS NOT NULL
GROUP BY departure_airport_code, arrival_airport_code, corp, flight_no
HAVING count(*) >= 10
QUALIFY place <= 3
