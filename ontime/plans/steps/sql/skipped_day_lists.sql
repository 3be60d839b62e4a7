-- uses: missing_day_lists
SELECT dt, corp FROM missing_day_lists WHERE missing
