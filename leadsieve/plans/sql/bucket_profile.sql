SELECT priority_bucket, recommended_action, count(*) AS lead_count,
       count(*) / (SELECT count(*) FROM crm_leads) AS share,
       min(priority_score) AS min_score, avg(priority_score) AS mean_score, max(priority_score) AS max_score,
       avg(lead_is_converted) AS conversion_rate
FROM scorecard
GROUP BY priority_bucket, recommended_action
