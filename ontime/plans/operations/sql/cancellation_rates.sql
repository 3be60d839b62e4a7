-- uses: decided_flights
SELECT
    corp, departure_airport_code, arrival_airport_code, count(*) FILTER (NOT is_cancelled) AS flown,
    count(*) FILTER (is_cancelled) AS cancelled, cancelled / count(*) AS cancel_rate
FROM decided_flights
GROUP BY corp, departure_airport_code, arrival_airport_code
