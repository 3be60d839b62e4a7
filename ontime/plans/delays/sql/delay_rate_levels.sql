-- uses: timed_flights
SELECT * EXCLUDE (late), count(*) AS flights, sum(late)::BIGINT AS late_flights, avg(late) AS late_rate
FROM (
    SELECT 'all' AS level, late FROM timed_flights
    UNION ALL BY NAME SELECT 'carrier' AS level, corp, late FROM timed_flights
    UNION ALL BY NAME SELECT 'flight' AS level, corp, flight_no, late FROM timed_flights
    UNION ALL BY NAME
    SELECT 'route' AS level, corp, departure_airport_code, arrival_airport_code, late FROM timed_flights
)
GROUP BY ALL
