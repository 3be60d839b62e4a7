-- uses: clocked_records
SELECT record_id, d_departure_date::DATE AS departure_day, d_arrival_date::DATE AS arrival_day FROM clocked_records
