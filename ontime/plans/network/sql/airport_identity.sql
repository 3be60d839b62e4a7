WITH RECURSIVE pairs (a, b) AS (
    SELECT code_1, code_2 FROM stored_airports
    UNION SELECT departure_airport_code_1, departure_airport_code_2 FROM flight_list
    UNION SELECT arrival_airport_code_1, arrival_airport_code_2 FROM flight_list
), edges (a, b) AS (
    SELECT a, b FROM pairs UNION SELECT b, a FROM pairs
), reached (code, other) AS (
    SELECT a, a FROM edges WHERE a <> ''
    UNION SELECT code, b FROM reached JOIN edges ON a = other WHERE b <> ''
)
SELECT code, min(other) AS group_code, count(*) AS group_size FROM reached GROUP BY code
