-- uses: finished_flights
SELECT link, corp, dt, flight_no, gate_out_delay, takeoff_delay, delay AS landing_delay, gate_in_delay, is_late
FROM finished_flights
