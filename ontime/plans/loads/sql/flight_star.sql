-- uses: flight_fact_append, airport_dim, route_dim, finished_flights
SELECT
    f.flight_id, f.link, f.corp, f.flight_no, d.apt_id AS departure_apt_id, a.apt_id AS arrival_apt_id, arl_id,
    finished_flights.delay
FROM flight_fact_append f
NATURAL LEFT JOIN (SELECT * EXCLUDE (is_new) FROM route_dim)
LEFT JOIN airport_dim d
    ON (d.airport, d.code_1, d.code_2) = (departure_airport, departure_airport_code_1, departure_airport_code_2)
LEFT JOIN airport_dim a
    ON (a.airport, a.code_1, a.code_2) = (arrival_airport, arrival_airport_code_1, arrival_airport_code_2)
LEFT JOIN finished_flights ON finished_flights.link = f.link
