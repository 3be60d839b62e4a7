SELECT flight_id, link, d.apt_id AS departure_apt_id, a.apt_id AS arrival_apt_id, arl_id
FROM stored_flights
NATURAL LEFT JOIN stored_routes
LEFT JOIN stored_airports d
    ON (d.airport, d.code_1, d.code_2) = (departure_airport, departure_airport_code_1, departure_airport_code_2)
LEFT JOIN stored_airports a
    ON (a.airport, a.code_1, a.code_2) = (arrival_airport, arrival_airport_code_1, arrival_airport_code_2)
