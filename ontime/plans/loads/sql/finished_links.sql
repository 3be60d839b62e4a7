SELECT DISTINCT link FROM flight_info WHERE link IS NOT NULL AND landing_time_actual IS NOT NULL
