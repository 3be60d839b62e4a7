SELECT *
FROM (
    SELECT row_id, 0, COLUMNS('departure_airport') FROM flight_list
    UNION ALL SELECT row_id, 1, COLUMNS('arrival_airport') FROM flight_list
) AS ends (row_id, side, airport, code_1, code_2)
