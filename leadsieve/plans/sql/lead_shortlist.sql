SELECT rank, display_name, lead_source, status, owner_role, model_probability,
       priority_score, priority_bucket, recommended_action
FROM distinct_prospects
WHERE priority_bucket = 'Hot'
  AND concat_ws(chr(10), display_name, lead_owner_id, lead_source, status, owner_role, name, company) ILIKE '%inc.%'
ORDER BY rank
LIMIT 25
