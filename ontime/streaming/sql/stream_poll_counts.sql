SELECT
    corp, window_start, window_start + INTERVAL 3 HOUR AS window_end, count(DISTINCT row_id) AS sightings,
    count(DISTINCT query_date) AS polls, count(DISTINCT link) AS links
FROM (SELECT *, date_trunc('hour', query_date) - to_hours(unnest([0, 1, 2])) AS window_start FROM flight_list)
GROUP BY corp, window_start
