-- uses: timed_flights
SELECT
    corp, flight_no, first(link ORDER BY dt, link) AS first_link, min(dt) AS first_dt, max(dt) AS last_dt,
    count(*) AS flights, sum(delay)::BIGINT AS total_delay
FROM (
    SELECT *, sum(1 - late) OVER (PARTITION BY corp, flight_no ORDER BY dt, link) AS punctual_so_far
    FROM timed_flights
    WHERE flight_no IS NOT NULL
)
WHERE is_late
GROUP BY corp, flight_no, punctual_so_far
HAVING count(*) >= 2
