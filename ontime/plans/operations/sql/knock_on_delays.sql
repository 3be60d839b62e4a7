-- uses: timed_flights
SELECT
    f.link, f.corp, f.delay, inbound.link AS inbound_link, inbound.delay AS inbound_delay,
    date_diff('minute', inbound.landing, f.takeoff)::INT AS ground_minutes
FROM timed_flights f
LEFT JOIN timed_flights inbound
    ON inbound.corp = f.corp AND inbound.flight_type = f.flight_type
    AND inbound.arrival_airport_code = f.departure_airport_code AND inbound.link <> f.link
    AND inbound.landing BETWEEN f.takeoff - INTERVAL 360 MINUTE AND f.takeoff - INTERVAL 30 MINUTE
QUALIFY row_number() OVER (PARTITION BY f.link ORDER BY inbound.landing DESC, inbound.link) = 1
