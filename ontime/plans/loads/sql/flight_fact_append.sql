-- uses: new_flights
SELECT *, false AS is_new FROM stored_flights UNION ALL SELECT * EXCLUDE (dt), true FROM new_flights
