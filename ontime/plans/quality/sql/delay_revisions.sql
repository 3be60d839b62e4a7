-- uses: clocked_records
SELECT
    link, arg_min(corp, record_id) AS corp, count(*) AS records, arg_min(delay, record_id) AS first_delay,
    arg_max(delay, record_id) AS last_delay, (first_delay > 15) <> (last_delay > 15) AS verdict_changed
FROM clocked_records
WHERE link IS NOT NULL AND delay IS NOT NULL
GROUP BY link
HAVING first_delay <> last_delay
