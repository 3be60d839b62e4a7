WITH cells AS (
    SELECT *, count(*) FILTER (value IS NULL) OVER (PARTITION BY row_id) AS nulls_in_row
    FROM (SELECT DISTINCT * FROM flight_list)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('flight_|_airport|link')))
)
SELECT
    column_name, count(*) AS row_count, count(*) - count(value) AS nulls,
    count(*) FILTER (trim(value, E' \t\r\n' || chr(160) || chr(12288)) = '') AS blanks,
    count(DISTINCT value) AS distinct_values, count(*) FILTER (value IS NULL AND nulls_in_row = 1) AS only_null,
    max(length(value))::INT AS max_length
FROM cells
GROUP BY column_name
