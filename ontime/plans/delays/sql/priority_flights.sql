-- uses: timed_flights
SELECT corp, flight_no, place, late_flights, lost_minutes, so_far / total AS cumulative_share
FROM (
    SELECT
        corp, flight_no, count(*) AS late_flights, sum(delay)::BIGINT AS lost_minutes,
        row_number() OVER costliest AS place,
        sum(sum(delay)) OVER costliest AS so_far,
        sum(sum(delay)) OVER (PARTITION BY corp) AS total
    FROM timed_flights
    WHERE is_late AND flight_no IS NOT NULL
    GROUP BY corp, flight_no
    WINDOW costliest AS (PARTITION BY corp ORDER BY sum(delay) DESC, flight_no)
)
WHERE 5 * (so_far - lost_minutes) < 4 * total
