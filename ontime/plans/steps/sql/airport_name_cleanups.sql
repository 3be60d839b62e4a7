-- uses: listed_airport_ends
SELECT
    airport,
    trim(replace(replace(airport, 'Int''l', ''), 'Intl', ''), E' \t\r\n' || chr(160) || chr(12288)) AS clean_airport,
    count(*) AS mentions
FROM listed_airport_ends
GROUP BY airport
