SELECT feature, category, count(*) AS n, sum(label)::BIGINT AS positives, prior,
       (positives + 50 * prior) / (n + 50) AS rate
FROM context_values
JOIN (SELECT *, avg(label) OVER () AS prior FROM stratified_split WHERE split = 'train') USING (lead_id)
WHERE category IS NOT NULL
GROUP BY feature, category, prior
