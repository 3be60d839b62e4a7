-- uses: zoned_records
SELECT record_id, departure_zone, arrival_zone FROM zoned_records
