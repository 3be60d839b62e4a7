-- uses: timed_flights
SELECT
    corp, flight_no, count(*) AS flights, sum(late)::BIGINT AS late_flights, avg(late) AS late_rate,
    avg(delay) AS mean_delay, rank() OVER (PARTITION BY corp ORDER BY sum(late) / count(*)) AS rank_in_carrier
FROM timed_flights
GROUP BY corp, flight_no
