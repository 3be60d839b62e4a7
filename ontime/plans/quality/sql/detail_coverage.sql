-- uses: finished_links
SELECT
    dt, corp, count(*) AS listed, count(*) FILTER (is_finished) AS finished,
    count(*) FILTER (is_crawled AND NOT is_finished) AS unfinished, count(*) FILTER (NOT is_crawled) AS uncrawled,
    avg(is_finished::INT) AS coverage
FROM (
    SELECT DISTINCT
        query_date::DATE AS dt, corp, link, link IN (FROM finished_links) AS is_finished,
        EXISTS (FROM flight_info WHERE flight_info.link = flight_list.link) AS is_crawled
    FROM flight_list
    WHERE link IS NOT NULL
)
GROUP BY ALL
