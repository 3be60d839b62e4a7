-- uses: timed_flights
SELECT * FROM timed_flights WHERE departure_airport_code IS NOT NULL AND arrival_airport_code IS NOT NULL
