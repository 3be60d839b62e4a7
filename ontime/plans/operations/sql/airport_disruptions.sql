-- uses: finished_flights
WITH disrupted AS (
    SELECT departure_airport_code AS airport_code, date_trunc('hour', takeoff) AS hour, takeoff_delay
    FROM finished_flights
    WHERE departure_airport_code IS NOT NULL AND takeoff IS NOT NULL AND takeoff_delay IS NOT NULL
    QUALIFY avg((takeoff_delay > 15)::INT) OVER (PARTITION BY airport_code, hour) > 0.5
)
SELECT
    airport_code, min(hour) AS started_at, count(DISTINCT hour)::INT AS hours, count(*) AS takeoffs,
    count(*) FILTER (takeoff_delay > 15) AS late_takeoffs,
    (sum(takeoff_delay) FILTER (takeoff_delay > 15))::BIGINT AS lost_minutes, max(takeoff_delay) AS max_delay
FROM (SELECT *, hour - to_hours(dense_rank() OVER (PARTITION BY airport_code ORDER BY hour)) AS episode FROM disrupted)
GROUP BY airport_code, episode
HAVING lost_minutes >= 120
