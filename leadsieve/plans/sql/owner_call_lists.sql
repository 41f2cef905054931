SELECT lead_owner_id,
       row_number() OVER (PARTITION BY lead_owner_id ORDER BY priority_score DESC, lead_id)::INTEGER AS position,
       lead_id, priority_score, priority_bucket, recommended_action
FROM context_scorecard JOIN (SELECT lead_id, lead_owner_id FROM feature_table) USING (lead_id)
WHERE lead_is_converted IS DISTINCT FROM 1 AND lead_owner_id IS NOT NULL
QUALIFY position <= 25
