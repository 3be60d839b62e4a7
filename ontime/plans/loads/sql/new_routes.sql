-- uses: prepared_lists
WITH firsts AS (
    SELECT COLUMNS('_airport'), min((dt, corp_order, row_id)) AS first_offer, min(dt) AS dt
    FROM prepared_lists NATURAL ANTI JOIN stored_routes
    WHERE COLUMNS('_airport') IS NOT NULL
    GROUP BY ALL
)
SELECT
    printf('ARL%03d', row_number() OVER (ORDER BY first_offer) + (
        SELECT coalesce(max(try_cast(regexp_extract(arl_id, '[0-9]+') AS BIGINT)), 0) FROM stored_routes
    )) AS arl_id,
    COLUMNS('_airport'), dt
FROM firsts
