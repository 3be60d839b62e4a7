-- uses: sightings_due_for_crawl, finished_links
SELECT DISTINCT ON (link)
    link, row_id, corp, flight_no, query_date, age_days,
    (SELECT count(DISTINCT record_id) FROM flight_info WHERE flight_info.link = due.link) AS attempts
FROM sightings_due_for_crawl due ANTI JOIN finished_links USING (link)
ORDER BY row_id
