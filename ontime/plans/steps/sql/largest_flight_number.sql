SELECT coalesce(max(try_cast(regexp_extract(flight_id, '[0-9]+') AS BIGINT)), 0) AS max_number FROM stored_flights
