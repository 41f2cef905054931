SELECT COLUMNS(lambda name: name NOT SIMILAR TO 'converted_.*|.*_date|owner_is_active') FROM lead_master
