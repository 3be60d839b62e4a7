-- uses: prepared_lists
WITH offers (dt, corp_order, side, row_id, airport, code_1, code_2) AS (
    SELECT dt, corp_order, 0, row_id, COLUMNS('departure_airport') FROM prepared_lists
    UNION ALL SELECT dt, corp_order, 1, row_id, COLUMNS('arrival_airport') FROM prepared_lists
), firsts AS (
    SELECT DISTINCT ON (airport, code_1, code_2) *
    FROM offers ANTI JOIN stored_airports USING (airport, code_1, code_2)
    WHERE airport || code_1 || code_2 IS NOT NULL
    ORDER BY dt, corp_order, side, row_id
)
SELECT
    printf('APT%03d', row_number() OVER (ORDER BY dt, corp_order, side, row_id) + (
        SELECT coalesce(max(try_cast(regexp_extract(apt_id, '[0-9]+') AS BIGINT)), 0) FROM stored_airports
    )) AS apt_id,
    airport, code_1, code_2, dt
FROM firsts
