-- uses: timed_flights
WITH covered AS (
    SELECT
        if(mask & 1 > 0, corp, NULL) AS corp,
        if(mask & 2 > 0, flight_type, NULL) AS flight_type,
        if(mask & 4 > 0, departure_airport_code, NULL) AS departure_airport_code,
        if(mask & 8 > 0, arrival_airport_code, NULL) AS arrival_airport_code,
        if(mask & 16 > 0, m_departure_time_estimate // 60, NULL) AS hour,
        bit_count(mask) AS traits, late
    FROM (SELECT *, unnest(range(1, 32)) AS mask FROM timed_flights)
)
SELECT
    corp, flight_type, departure_airport_code, arrival_airport_code, hour,
    count(*) AS flights, sum(late)::BIGINT AS late_flights, avg(late) AS late_rate,
    sum(late) * (SELECT count(*) FROM timed_flights)
        / nullif(count(*) * (SELECT sum(late) FROM timed_flights), 0) AS lift
FROM covered
WHERE traits <= 3
    AND traits = list_count([corp, flight_type, departure_airport_code, arrival_airport_code, hour::VARCHAR])
GROUP BY corp, flight_type, departure_airport_code, arrival_airport_code, hour
HAVING count(*) >= 20 AND 1000 * count(*) >= (SELECT count(*) FROM timed_flights) AND lift >= 1.5
