-- uses: timed_flights
WITH measured AS (
    SELECT
        flight_type, late,
        replace(trim(fly_distance, E' \t\r\n' || chr(160) || chr(12288)), ',', '') AS distance,
        try_cast(regexp_extract(distance, '^([0-9]+) (公里|km|mi)$', 1) AS DOUBLE)
            * if(distance LIKE '%mi', 1.609344, 1) AS km
    FROM timed_flights
)
SELECT
    flight_type,
    CASE
        WHEN km < 1500 THEN 'short' WHEN km < 4000 THEN 'medium' WHEN km >= 4000 THEN 'long' ELSE 'unknown'
    END AS band,
    count(*) AS flights, sum(late)::BIGINT AS late_flights, avg(late) AS late_rate, avg(km) AS mean_km
FROM measured
GROUP BY ALL
