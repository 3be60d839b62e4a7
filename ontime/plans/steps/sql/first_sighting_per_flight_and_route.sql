SELECT * EXCLUDE (sync)
FROM flight_list
QUALIFY row_number() OVER (
    PARTITION BY corp, flight_no, departure_airport_code_1, arrival_airport_code_1 ORDER BY row_id
) = 1
