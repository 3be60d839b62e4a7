-- uses: clocked_records
SELECT clocked_records.*, d.zone_id AS departure_zone, a.zone_id AS arrival_zone
FROM clocked_records
LEFT JOIN airport_zones d ON d.airport_code = departure_airport_code AND d.abbrev = departure_timezone
LEFT JOIN airport_zones a ON a.airport_code = arrival_airport_code AND a.abbrev = arrive_timezone
