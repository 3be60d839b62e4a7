WITH entries AS (
    SELECT entry_id, unnest(weekday_text) AS entry, generate_subscripts(weekday_text, 1) AS day_no FROM place_hours
), days AS (
    SELECT *, trim(entry[instr(entry, ': ') + 2:], E' \t\r\n' || chr(160) || chr(12288)) AS value
    FROM entries
    WHERE contains(entry, ': ')
), pieces AS (
    SELECT *, unnest(split(value, ',')) AS piece, generate_subscripts(split(value, ','), 1) AS period_no
    FROM days
    WHERE value <> '休息'
), timed AS (
    SELECT
        *,
        value = '24 小時營業' AS always,
        regexp_extract(
            translate(piece, E'\t\r\n' || chr(160) || chr(12288), '     '),
            '^ *([01]?[0-9]|2[0-3]):([0-5][0-9]) *[-–] *([01]?[0-9]|2[0-3]):([0-5][0-9]) *$',
            ['h1', 'm1', 'h2', 'm2']
        ) AS t
    FROM pieces
)
SELECT
    entry_id, day_no::INT AS day_no, period_no::INT AS period_no,
    if(always, 0, try_cast(t.h1 AS INT) * 60 + try_cast(t.m1 AS INT)) AS start_minute,
    if(always, 0, try_cast(t.h2 AS INT) * 60 + try_cast(t.m2 AS INT)) AS end_minute,
    if(always, 24, (end_minute - start_minute + 1440) % 1440 / 60) AS hours
FROM timed
