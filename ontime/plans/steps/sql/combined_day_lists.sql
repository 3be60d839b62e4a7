SELECT DISTINCT ON (dt, link) query_date::DATE AS dt, corp, query_date, COLUMNS('flight_|_airport|link')
FROM flight_list JOIN carriers USING (corp)
ORDER BY hour(query_date), corp_order, row_id
