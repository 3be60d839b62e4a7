WITH ends (record_id, side, airport_code, abbrev) AS (
    SELECT record_id, 0, departure_airport_code, departure_timezone FROM flight_info
    UNION SELECT record_id, 1, arrival_airport_code, arrive_timezone FROM flight_info
), counted AS (
    SELECT
        airport_code, abbrev, count(*) AS uses, zone_id,
        (SELECT count(DISTINCT z.zone_id) FROM airport_zones z WHERE z.abbrev = ends.abbrev) AS candidates
    FROM ends LEFT JOIN airport_zones USING (airport_code, abbrev)
    WHERE airport_code IS NOT NULL AND abbrev IS NOT NULL
    GROUP BY airport_code, abbrev, zone_id
)
SELECT
    *,
    CASE
        WHEN zone_id IS NOT NULL THEN 'resolved' WHEN candidates = 0 THEN 'unknown_abbrev'
        WHEN candidates = 1 THEN 'unknown_airport' ELSE 'ambiguous'
    END AS status
FROM counted
