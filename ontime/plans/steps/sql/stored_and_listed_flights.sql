SELECT * FROM stored_flights UNION ALL BY NAME SELECT * FROM flight_list
