-- uses: clocked_records
WITH unreadable AS (
    SELECT record_id, parsed[3:] AS column_name, if(parsed LIKE 'd%', 'bad_date', 'bad_clock') AS problem
    FROM (SELECT record_id, COLUMNS('^[md]_.*') IS NULL AS "\0" FROM clocked_records)
    UNPIVOT (failed FOR parsed IN (COLUMNS('^[md]_')))
    WHERE failed
)
SELECT record_id, column_name, if(value IS NULL, 'missing', problem) AS problem, value
FROM (SELECT DISTINCT * FROM flight_info)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('link|flight_no|_(code|date|timezone|estimate|actual)$')))
LEFT JOIN unreadable USING (record_id, column_name)
WHERE if(value IS NULL, column_name NOT LIKE '%gate%', unreadable.problem IS NOT NULL)
