SELECT * FROM flight_info WHERE landing_time_actual IS NOT NULL AND arrival_date IS NOT NULL
