SELECT
    file_id, file_path, try_strptime(name.day, '%Y%m%d')::DATE AS dt, if(dt IS NULL, NULL, name.carrier) AS corp
FROM (
    SELECT
        *,
        regexp_extract(split_part(file_path, '/', -1), '^([0-9]{8})_(.+)_FlightList\.csv$', ['day', 'carrier']) AS name
    FROM list_files
)
