-- uses: zoned_records
SELECT
    record_id, corp, flight_no, flight_type, flight_company, fly_distance, departure_airport_code, departure_city,
    arrival_airport_code, arrival_city, leave_gate_estimate, leave_gate_actual, arrive_gate_estimate,
    arrive_gate_actual, link,
    timezone('UTC', timezone(departure_zone, d_departure_date + to_minutes(m_departure_time_estimate)))
        AS departure_estimate_utc,
    timezone('UTC', timezone(departure_zone, takeoff)) AS departure_actual_utc,
    timezone('UTC', timezone(arrival_zone, d_arrival_date + to_minutes(m_landing_time_estimate)))
        AS arrival_estimate_utc,
    timezone('UTC', timezone(arrival_zone, landing)) AS arrival_actual_utc
FROM zoned_records
WHERE arrival_date IS NOT NULL
