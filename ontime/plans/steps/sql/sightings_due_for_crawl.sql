SELECT
    row_id, corp, flight_no, link, query_date,
    date_sub('day', query_date, (SELECT max(query_date) FROM flight_list))::INT AS age_days
FROM flight_list
WHERE link IS NOT NULL AND sync = 0 AND query_date + INTERVAL 48 HOUR <= (SELECT max(query_date) FROM flight_list)
