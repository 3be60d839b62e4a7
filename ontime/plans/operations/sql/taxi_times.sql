-- uses: finished_flights
WITH clock_differences (airport_code, direction, difference) AS (
    SELECT departure_airport_code, 'out', m_departure_time_actual - m_leave_gate_actual FROM finished_flights
    UNION ALL SELECT arrival_airport_code, 'in', m_arrive_gate_actual - m_landing_time_actual FROM finished_flights
)
SELECT
    airport_code, direction, count(*) AS movements, avg(minutes) AS mean_minutes,
    quantile_cont(minutes, 0.5) AS p50, quantile_cont(minutes, 0.9) AS p90
FROM (SELECT *, (difference + 1440) % 1440 AS minutes FROM clock_differences)
WHERE airport_code IS NOT NULL AND minutes <= 720
GROUP BY ALL
