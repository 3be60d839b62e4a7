SELECT * EXCLUDE (
    departure_date, departure_time_estimate, departure_time_actual, departure_timezone,
    arrival_date, landing_time_estimate, landing_time_actual, arrive_timezone
)
FROM flight_info
