WITH tables (table_name, prefix, ids) AS (
    SELECT 'stored_airports', 'APT', list(apt_id) FROM stored_airports
    UNION ALL SELECT 'stored_routes', 'ARL', list(arl_id) FROM stored_routes
    UNION ALL SELECT 'stored_flights', 'FLT_', list(flight_id) FROM stored_flights
), numbered AS (
    SELECT
        *,
        list_sort(list_distinct(list_concat([0], [try_cast(regexp_extract(id, '[0-9]+') AS BIGINT) FOR id IN ids])))
            AS numbers
    FROM tables
)
SELECT
    table_name, coalesce(len(ids), 0) AS row_count, numbers[-1] AS max_number,
    numbers[-1] - (len(numbers) - 1) AS unused_numbers,
    coalesce(list_max([pair[2] - pair[1] - 1 FOR pair IN list_zip(numbers, numbers[2:])]), 0) AS longest_gap,
    printf('%s%03d', prefix, numbers[-1] + 1) AS next_id
FROM numbered
