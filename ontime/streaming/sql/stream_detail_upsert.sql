SELECT DISTINCT ON (link) * EXCLUDE (fetched_at), landing_time_actual IS NOT NULL AS finished
FROM flight_info
WHERE link IS NOT NULL
ORDER BY finished DESC, if(finished, record_id, -record_id)
