SELECT *, concat_ws(' | ', coalesce(name, company, lead_id, lead_owner_id), priority_bucket,
                    round(priority_score::DECIMAL(18, 9), 1)) AS display_name
FROM prospect_ranking
QUALIFY rank = min(rank) OVER (PARTITION BY lead_id, lead_owner_id, name, company)
