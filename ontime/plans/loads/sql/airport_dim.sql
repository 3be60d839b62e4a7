-- uses: new_airports
SELECT *, false AS is_new FROM stored_airports UNION ALL SELECT * EXCLUDE (dt), true FROM new_airports
