SELECT 'list_pages' AS table_name, count(*) AS row_count FROM list_pages
UNION ALL SELECT 'flight_list', count(*) FROM flight_list
UNION ALL SELECT 'detail_pages', count(*) FROM detail_pages
UNION ALL SELECT 'flight_info', count(*) FROM flight_info
UNION ALL SELECT 'stored_flights', count(*) FROM stored_flights
