SELECT departure_airport AS airport, departure_airport_code_1 AS code_1, departure_airport_code_2 AS code_2
FROM flight_list
