-- uses: finished_links
SELECT DISTINCT
    row_id, corp, query_date, l.link, if(f.link IS NULL, l.sync, 1) AS sync,
    f.link IS NOT NULL AND l.sync IS DISTINCT FROM 1 AS changed
FROM flight_list l LEFT JOIN finished_links f ON f.link = l.link
