-- uses: prepared_lists
WITH lined_up AS (
    SELECT *, row_number() OVER (ORDER BY part, number NULLS LAST, flight_id, dt, corp_order, row_id) AS place
    FROM (
        SELECT *, 0 AS part, try_cast(regexp_extract(flight_id, '[0-9]+') AS BIGINT) AS number FROM stored_flights
        UNION ALL BY NAME SELECT *, 1 AS part FROM prepared_lists
    )
)
SELECT
    printf('FLT_%03d', row_number() OVER (ORDER BY place)) AS flight_id,
    flight_no, corp, flight_type, COLUMNS('_airport'), link, query_date
FROM (SELECT DISTINCT ON (link) * FROM lined_up ORDER BY place)
WHERE COLUMNS('flight_no|flight_type|_airport|link') IS NOT NULL
