-- uses: finished_links
SELECT row_id, link, sync, coalesce(link IN (FROM finished_links), false) AS collected FROM flight_list
