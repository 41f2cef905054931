SELECT *, contribution - avg(contribution) OVER (PARTITION BY feature) AS shapley_value
FROM (SELECT lead_id, feature, sum(contribution) AS contribution FROM term_contributions GROUP BY ALL)
WHERE feature != 'intercept'
