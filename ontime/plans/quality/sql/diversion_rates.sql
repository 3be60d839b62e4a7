-- uses: list_detail_reconcile, airport_identity
WITH landed AS (
    SELECT
        coalesce(listed.group_code, listed_arrival) AS airport_code,
        status = 'different' AND airport_code <> coalesce(actual.group_code, actual_arrival) AS is_diverted
    FROM list_detail_reconcile
    LEFT JOIN airport_identity listed ON listed.code = listed_arrival
    LEFT JOIN airport_identity actual ON actual.code = actual_arrival
    WHERE status IN ('match', 'different')
)
SELECT
    airport_code, count(*) AS flights, count(*) FILTER (is_diverted) AS diverted,
    avg(is_diverted::INT) AS diversion_rate
FROM landed
GROUP BY airport_code
