-- uses: clocked_records
SELECT record_id, takeoff AS takeoff_local, landing AS landing_local FROM clocked_records
