-- uses: finished_flights
SELECT *, is_late::INT AS late FROM finished_flights WHERE delay IS NOT NULL
