-- lead_list = crm_list
SELECT text_key AS lead_id, rank, status, lead_source, owner_role, priority_score, priority_percentile,
       priority_bucket, recommended_action, reason_1, reason_2, reason_3, xai_summary
FROM rule_ranking
