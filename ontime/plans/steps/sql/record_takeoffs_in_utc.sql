-- uses: zoned_records
SELECT
    record_id, departure_zone, takeoff AS takeoff_local,
    timezone('UTC', timezone(departure_zone, takeoff)) AS takeoff_utc
FROM zoned_records
