-- lead_list = opportunity_list
SELECT id AS opportunity_id, rank, account_name, ranking.lead_source, owner_role,
       priority_score, priority_percentile, priority_bucket, recommended_action
FROM rule_ranking ranking
JOIN crm_opportunities ON id = text_key
LEFT JOIN (SELECT DISTINCT id AS account_id, name AS account_name FROM crm_accounts) USING (account_id)
