-- uses: finished_flights
WITH links AS (
    SELECT link FROM flight_list UNION SELECT link FROM flight_info
), entries AS (
    SELECT DISTINCT ON (link) * FROM flight_list ORDER BY row_id
)
SELECT
    link, arrival_airport_code_1 AS listed_arrival, arrival_airport_code AS actual_arrival,
    CASE
        WHEN row_id IS NULL THEN 'not_listed'
        WHEN NOT EXISTS (FROM flight_info WHERE flight_info.link = links.link) THEN 'no_detail'
        WHEN record_id IS NULL THEN 'unfinished'
        WHEN listed_arrival IS NULL OR actual_arrival IS NULL THEN 'unknown'
        WHEN actual_arrival = listed_arrival OR actual_arrival = arrival_airport_code_2 THEN 'match'
        ELSE 'different'
    END AS status
FROM links LEFT JOIN entries USING (link) LEFT JOIN finished_flights USING (link)
WHERE link IS NOT NULL
