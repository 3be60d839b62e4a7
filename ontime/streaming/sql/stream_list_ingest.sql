SELECT DISTINCT ON (link) query_date::DATE AS dt, * EXCLUDE (sync)
FROM flight_list
WHERE link IS NOT NULL
ORDER BY row_id
