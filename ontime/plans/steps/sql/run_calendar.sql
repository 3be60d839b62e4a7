SELECT run_date, strftime(run_date - 1, '%Y%m%d') AS list_day, strftime(run_date - 2, '%Y%m%d') AS detail_day
FROM (
    SELECT unnest(generate_series(min(query_date)::DATE + 1, max(query_date)::DATE + 2, INTERVAL 1 DAY))::DATE
    FROM flight_list
) AS dates (run_date)
