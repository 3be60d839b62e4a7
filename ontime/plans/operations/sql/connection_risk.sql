-- uses: finished_flights
SELECT
    inbound.corp, inbound.arrival_airport_code AS airport_code, count(*) AS connections,
    count(*) FILTER (date_diff('minute', inbound.landing, onward.takeoff) < 45) AS missed,
    missed / connections AS missed_rate
FROM finished_flights inbound
JOIN finished_flights onward
    ON onward.corp = inbound.corp AND onward.departure_airport_code = inbound.arrival_airport_code
WHERE onward.link <> inbound.link
    AND date_diff('minute', inbound.landing, onward.takeoff) + inbound.delay - onward.takeoff_delay BETWEEN 60 AND 180
GROUP BY inbound.corp, inbound.arrival_airport_code
