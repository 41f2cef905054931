SELECT lead_id, label, priority_score, threshold, (priority_score >= threshold)::INTEGER AS predicted
FROM (SELECT *, median(priority_score) FILTER (split = 'train') OVER () AS threshold FROM fitted_scorecard)
WHERE split = 'test'
