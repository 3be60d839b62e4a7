-- uses: timed_flights
WITH marked AS (
    SELECT
        *,
        departure_time_estimate IS DISTINCT FROM lag(departure_time_estimate) OVER (
            PARTITION BY corp, flight_no ORDER BY dt, link
        ) AS retimed
    FROM timed_flights
    WHERE flight_no IS NOT NULL AND m_departure_time_estimate IS NOT NULL
), versioned AS (
    SELECT *, sum(retimed::INT) OVER (PARTITION BY corp, flight_no ORDER BY dt, link)::INT AS version FROM marked
)
SELECT
    corp, flight_no, version, departure_time_estimate, min(dt) AS valid_from,
    lead(min(dt)) OVER (PARTITION BY corp, flight_no ORDER BY version) AS valid_to,
    count(*) AS flights, sum(late)::BIGINT AS late_flights, avg(late) AS late_rate
FROM versioned
GROUP BY corp, flight_no, version, departure_time_estimate
