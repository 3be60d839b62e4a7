WITH expected AS (
    SELECT
        corp,
        unnest((
            SELECT generate_series(min(query_date)::DATE, max(query_date)::DATE, INTERVAL 1 DAY) FROM flight_list
        ))::DATE AS dt
    FROM carriers
)
SELECT
    dt, corp, strftime(dt, '%Y%m%d') || '_' || corp || '_FlightList.csv' AS file_name,
    count(DISTINCT row_id) AS sightings, count(DISTINCT link) AS links, count(row_id) = 0 AS missing
FROM expected LEFT JOIN (SELECT *, query_date::DATE AS dt FROM flight_list) USING (corp, dt)
GROUP BY dt, corp
