SELECT row_id, rank, lead_id, lead_owner_id, name, company, display_name, priority_score, priority_bucket
FROM distinct_prospects
