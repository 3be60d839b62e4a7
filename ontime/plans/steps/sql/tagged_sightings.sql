SELECT row_id, 'live' AS source, query_date::DATE AS dt, corp, link FROM flight_list
