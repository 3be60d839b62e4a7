WITH covered AS (
    SELECT DISTINCT corp, date_trunc('hour', query_date) AS hour FROM flight_list
), gaps AS (
    SELECT corp, lag(hour) OVER (PARTITION BY corp ORDER BY hour) + INTERVAL 1 HOUR AS gap_start, hour AS gap_end
    FROM covered
)
SELECT
    corp, gap_start, gap_end, count(*)::INT AS missed_hours,
    (count(*) FILTER (missed NOT IN (SELECT hour FROM covered)))::INT AS all_silent_hours
FROM (SELECT *, unnest(range(gap_start, gap_end, INTERVAL 1 HOUR)) AS missed FROM gaps)
GROUP BY ALL
