-- uses: timed_flights
SELECT
    corp, flight_no, count(*) AS flights, sum(late)::BIGINT AS late_flights, carrier_rate,
    (sum(late) + 20 * carrier_rate) / (count(*) + 20) AS risk
FROM (SELECT *, avg(late) OVER (PARTITION BY corp) AS carrier_rate FROM timed_flights)
WHERE flight_no IS NOT NULL
GROUP BY corp, flight_no, carrier_rate
