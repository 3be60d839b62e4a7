WITH marked AS (
    SELECT *, query_date - lag(query_date) OVER (PARTITION BY link ORDER BY query_date) > INTERVAL 90 MINUTE AS opens
    FROM (SELECT DISTINCT row_id, link, query_date FROM flight_list WHERE link IS NOT NULL)
)
SELECT link, min(query_date) AS first_seen, max(query_date) AS last_seen, count(*) AS sightings
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY link ORDER BY query_date) AS session FROM marked)
GROUP BY link, session
