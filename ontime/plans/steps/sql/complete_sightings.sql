SELECT * EXCLUDE (sync) FROM flight_list WHERE COLUMNS(* EXCLUDE (sync)) IS NOT NULL
