-- uses: routed_flights
WITH RECURSIVE routes AS (
    SELECT
        departure_airport_code AS origin, arrival_airport_code AS destination,
        (count(*) - sum(late) + 1) / (count(*) + 2) AS reliability
    FROM routed_flights
    WHERE departure_airport_code <> arrival_airport_code
    GROUP BY ALL
), paths (origin, destination, legs, reliability) USING KEY (origin, destination) AS (
    SELECT origin, destination, 1, reliability FROM routes
    UNION ALL
    SELECT p.origin, r.destination, p.legs + 1, max(p.reliability * r.reliability)
    FROM paths p
    JOIN routes r ON r.origin = p.destination AND r.destination <> p.origin
    ANTI JOIN recurring.paths known ON known.origin = p.origin AND known.destination = r.destination
    GROUP BY ALL
)
SELECT * FROM paths
