SELECT COLUMNS('_airport') FROM flight_list
