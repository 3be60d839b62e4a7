-- uses: run_calendar, prepared_lists, new_airports, new_routes, new_flights, flight_info_utc
WITH converted AS (
    SELECT dt, list_count([*COLUMNS('_utc')]) = 4 AS complete
    FROM flight_info_utc JOIN (SELECT DISTINCT record_id, dt FROM flight_info) USING (record_id)
)
SELECT
    run_date, list_day, detail_day,
    (SELECT count(*) FROM carriers) - (SELECT count(DISTINCT corp) FROM prepared_lists WHERE dt = run_date - 1)
        AS missing_carriers,
    (SELECT count(*) FROM new_airports WHERE dt = run_date - 1) AS new_airports,
    (SELECT count(*) FROM new_routes WHERE dt = run_date - 1) AS new_routes,
    (SELECT count(*) FROM new_flights WHERE dt = run_date - 1) AS new_flights,
    (SELECT count(*) FROM stored_airports) + (SELECT count(*) FROM new_airports WHERE dt < run_date) AS airports,
    (SELECT count(*) FROM stored_routes) + (SELECT count(*) FROM new_routes WHERE dt < run_date) AS routes,
    (SELECT count(*) FROM stored_flights) + (SELECT count(*) FROM new_flights WHERE dt < run_date) AS flights,
    (SELECT count(*) FROM converted WHERE dt = run_date - 2) AS utc_records,
    (SELECT count(*) FROM converted WHERE dt = run_date - 2 AND complete) AS utc_complete
FROM run_calendar
