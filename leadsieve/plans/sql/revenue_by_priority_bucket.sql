SELECT priority_bucket, count(*) AS lead_count, count(opportunity_count) AS leads_with_opportunity,
       coalesce(sum(COLUMNS(['opportunity_count', 'won_amount', 'order_count', 'order_amount'])), 0)::BIGINT,
       coalesce(sum(order_amount), 0) / count(*) AS order_amount_per_lead
FROM crm_rule_ranking LEFT JOIN opportunity_summary USING (lead_id)
GROUP BY priority_bucket
