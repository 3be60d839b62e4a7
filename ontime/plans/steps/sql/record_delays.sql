-- uses: clocked_records
SELECT record_id, gate_out_delay, takeoff_delay, delay AS landing_delay, gate_in_delay FROM clocked_records
