SELECT DISTINCT feature, coalesce(value, 0) AS value,
       count(*) OVER (PARTITION BY feature ORDER BY value) AS cum_count,
       count(*) OVER (PARTITION BY feature) AS n
FROM (SELECT feature FROM scorecard_weights WHERE context IS NOT NULL AND block != 'context')
LEFT JOIN (FROM feature_values JOIN stratified_split USING (lead_id) WHERE split = 'train' AND value IS NOT NULL)
    USING (feature)
