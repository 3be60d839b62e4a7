-- Each list row once, with its day and with clean airport names.
SELECT DISTINCT
    * REPLACE (
        trim(replace(replace(departure_airport, 'Int''l', ''), 'Intl', ''), E' \t\r\n' || chr(160) || chr(12288))
            AS departure_airport,
        trim(replace(replace(arrival_airport, 'Int''l', ''), 'Intl', ''), E' \t\r\n' || chr(160) || chr(12288))
            AS arrival_airport
    ),
    query_date::DATE AS dt
FROM flight_list
