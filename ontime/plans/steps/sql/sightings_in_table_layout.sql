SELECT flight_no, corp, flight_type, COLUMNS('_airport'), link, query_date FROM flight_list
