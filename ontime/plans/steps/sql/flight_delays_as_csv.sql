-- uses: flight_delays
SELECT * REPLACE (nullif(link, '') AS link, nullif(corp, '') AS corp, nullif(flight_no, '') AS flight_no)
FROM flight_delays
