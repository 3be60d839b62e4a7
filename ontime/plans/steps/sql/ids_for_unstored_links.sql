-- uses: largest_flight_number
SELECT printf('FLT_%03d', row_number() OVER (ORDER BY min(row_id)) + (FROM largest_flight_number)) AS flight_id, link
FROM flight_list ANTI JOIN stored_flights USING (link)
WHERE link IS NOT NULL
GROUP BY link
