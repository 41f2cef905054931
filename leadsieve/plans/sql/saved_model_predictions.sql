SELECT lead_id, fsum(contribution) AS logit, 1 / (1 + exp(-logit)) AS model_probability
FROM term_contributions
GROUP BY lead_id
