SELECT
    flight_id AS old_id, link,
    printf('FLT_%03d', row_number() OVER (
        ORDER BY try_cast(regexp_extract(flight_id, '[0-9]+') AS BIGINT) NULLS LAST, flight_id
    )) AS flight_id
FROM stored_flights
