-- uses: finished_flights
SELECT
    corp, count(*) AS flights,
    sum(gate_out_delay)::BIGINT AS gate_minutes,
    sum(takeoff_delay - gate_out_delay)::BIGINT AS taxi_out_minutes,
    sum(delay - takeoff_delay)::BIGINT AS air_minutes,
    sum(gate_in_delay - delay)::BIGINT AS taxi_in_minutes,
    sum(gate_in_delay)::BIGINT AS total_minutes
FROM finished_flights
WHERE gate_out_delay + takeoff_delay + delay + gate_in_delay IS NOT NULL
GROUP BY corp
