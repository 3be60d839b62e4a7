SELECT * FROM flight_info
