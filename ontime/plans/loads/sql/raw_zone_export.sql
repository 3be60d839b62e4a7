SELECT DISTINCT
    row_id, query_date::DATE AS dt, corp, query_date, nullif(COLUMNS('flight_.*|.*_airport.*|link'), '') AS "\0", sync
FROM flight_list
