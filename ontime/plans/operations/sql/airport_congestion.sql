-- uses: finished_flights
SELECT
    link, departure_airport_code, takeoff AS takeoff_local,
    (
        SELECT count(*) FROM finished_flights other
        WHERE other.departure_airport_code = f.departure_airport_code
            AND other.takeoff >= f.takeoff - INTERVAL 60 MINUTE AND other.takeoff < f.takeoff
    ) AS recent_takeoffs,
    (
        SELECT count(*) FROM finished_flights other
        WHERE other.arrival_airport_code = f.departure_airport_code
            AND other.landing >= f.takeoff - INTERVAL 60 MINUTE AND other.landing < f.takeoff
    ) AS recent_landings,
    takeoff_delay
FROM finished_flights f
WHERE takeoff IS NOT NULL AND departure_airport_code IS NOT NULL
