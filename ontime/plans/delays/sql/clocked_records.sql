-- Each detail record once, with its clocks as minutes (m_...), its dates as dates (d_...) and its delays.
WITH parsed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(COLUMNS('.*_(?:estimate|actual)'), '([01][0-9]|2[0-3]):[0-5][0-9]')
            THEN epoch(try_cast(COLUMNS('.*_(?:estimate|actual)') || ':00' AS TIME))::INT // 60
        END AS "m_\0",
        try_strptime(
            regexp_extract(
                COLUMNS('.*_date'),
                '^[ \t\r\n\xa0\x{3000}]*([0-9]{4}年 [0-9]{1,2}月 [0-9]{1,2}日)[ \t\r\n\xa0\x{3000}]*(\(|$)',
                1
            ),
            '%Y年 %m月 %d日'
        ) AS "d_\0"
    FROM (SELECT DISTINCT * FROM flight_info)
)
SELECT
    *,
    (m_leave_gate_actual - m_leave_gate_estimate + 1440 + 719) % 1440 - 719 AS gate_out_delay,
    (m_departure_time_actual - m_departure_time_estimate + 1440 + 719) % 1440 - 719 AS takeoff_delay,
    (m_landing_time_actual - m_landing_time_estimate + 1440 + 719) % 1440 - 719 AS delay,
    (m_arrive_gate_actual - m_arrive_gate_estimate + 1440 + 719) % 1440 - 719 AS gate_in_delay,
    d_departure_date + to_minutes(m_departure_time_actual) AS takeoff,
    d_arrival_date + to_minutes(m_landing_time_actual) AS landing
FROM parsed
