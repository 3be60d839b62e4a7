-- uses: clocked_records
SELECT *, delay > 15 AS is_late
FROM clocked_records
WHERE link IS NOT NULL AND landing_time_actual IS NOT NULL
QUALIFY record_id = min(record_id) OVER (PARTITION BY link)
