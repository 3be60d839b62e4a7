-- uses: prepared_lists
WITH daily_firsts AS (
    SELECT DISTINCT ON (link, dt) * FROM prepared_lists ORDER BY corp_order, row_id
), firsts AS (
    SELECT DISTINCT ON (link) *
    FROM daily_firsts
    WHERE COLUMNS('flight_|_airport|link') IS NOT NULL AND link NOT IN (SELECT link FROM stored_flights)
    ORDER BY dt
)
SELECT
    printf('FLT_%03d', row_number() OVER (ORDER BY dt, corp_order, row_id) + (
        SELECT coalesce(max(try_cast(regexp_extract(flight_id, '[0-9]+') AS BIGINT)), 0) FROM stored_flights
    )) AS flight_id,
    flight_no, corp, flight_type, COLUMNS('_airport'), link, query_date, dt
FROM firsts
