SELECT lead_id AS text_key, 0 AS number_key, COLUMNS(*)::VARCHAR FROM feature_table
