-- uses: new_routes
SELECT *, false AS is_new FROM stored_routes UNION ALL SELECT * EXCLUDE (dt), true FROM new_routes
