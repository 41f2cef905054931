-- lead_list = prospect_list
SELECT row_id, lead_id, name, company, notes, ranking.* EXCLUDE (text_key, number_key)
FROM rule_ranking ranking JOIN prospect_list USING (number_key)
