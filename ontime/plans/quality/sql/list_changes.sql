SELECT
    link, field, row_id, query_date AS changed_at,
    lag(value) OVER (PARTITION BY link, field ORDER BY query_date, row_id) AS old_value, value AS new_value
FROM (SELECT DISTINCT * FROM flight_list) UNPIVOT (value FOR field IN (flight_type, arrival_airport_code_2))
WHERE link IS NOT NULL AND value <> ''
QUALIFY old_value <> new_value
