SELECT row_id, status_context_score, lead_source_context_score, owner_role_context_score, context_score,
       engagement_score, urgency_score, activity_strength_score,
       priority_score, priority_percentile, priority_bucket, recommended_action
FROM prospect_ranking
