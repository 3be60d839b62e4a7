-- uses: listed_airport_ends
WITH mentions AS (
    SELECT airport, code_1, code_2, count(DISTINCT (row_id, side)) AS ends FROM listed_airport_ends GROUP BY ALL
), cleaned AS (
    SELECT
        *,
        trim(replace(replace(airport, 'Int''l', ''), 'Intl', ''), E' \t\r\n' || chr(160) || chr(12288)) AS clean_airport
    FROM stored_airports
)
SELECT
    apt_id, clean_airport,
    first(apt_id) OVER (same_airport ORDER BY try_cast(regexp_extract(apt_id, '[0-9]+') AS BIGINT) NULLS LAST, apt_id)
        AS kept_apt_id,
    count(*) OVER same_airport AS group_size, coalesce(ends, 0) AS list_mentions
FROM cleaned LEFT JOIN mentions USING (airport, code_1, code_2)
WINDOW same_airport AS (PARTITION BY clean_airport, code_1, code_2)
