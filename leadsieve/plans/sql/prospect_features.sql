-- lead_list = prospect_list
SELECT row_id, lead_id, completed.* EXCLUDE (text_key, number_key)
FROM completed_list completed JOIN prospect_list USING (number_key)
