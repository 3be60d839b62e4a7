SELECT entry_id, hours_text FROM place_hours WHERE lower(hours_text) IN ('', '0', 'nan', 'na', 'null', 'none')
