-- uses: finished_links
SELECT row_id, corp, query_date, link FROM flight_list ANTI JOIN finished_links USING (link)
