WITH judged AS (
    SELECT
        *, landing_time_actual IS NULL AS is_cancelled,
        min(record_id) FILTER (landing_time_actual IS NOT NULL) OVER flight AS first_finished,
        max(record_id) OVER flight AS last_record,
        count(coalesce(departure_time_actual, landing_time_actual)) OVER flight = 0
            AND max(fetched_at::DATE - dt) OVER flight >= 2 AS never_left
    FROM flight_info WHERE link IS NOT NULL
    WINDOW flight AS (PARTITION BY link)
)
SELECT DISTINCT link, record_id, corp, departure_airport_code, arrival_airport_code, is_cancelled
FROM judged WHERE record_id = first_finished OR never_left AND record_id = last_record
