-- uses: timed_flights
SELECT
    isodow(d_departure_date)::INT AS weekday, m_departure_time_estimate // 60 AS hour,
    count(*) AS flights, sum(late)::BIGINT AS late_flights, avg(late) AS late_rate, avg(delay) AS mean_delay
FROM timed_flights
GROUP BY ALL
