WITH listed AS (
    SELECT link, min(query_date) AS first_seen, first_seen + INTERVAL 72 HOUR AS deadline
    FROM flight_list
    WHERE link IS NOT NULL
    GROUP BY link
), finished AS (
    SELECT link, min(fetched_at) AS finished_at FROM flight_info WHERE landing_time_actual IS NOT NULL GROUP BY link
)
SELECT
    link, first_seen, finished_at,
    CASE
        WHEN finished_at IS NOT NULL THEN if(finished_at <= deadline, 'in_time', 'slow')
        ELSE if(deadline < (SELECT max(query_date) FROM flight_list), 'overdue', 'waiting')
    END AS status
FROM listed LEFT JOIN finished USING (link)
