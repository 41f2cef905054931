WITH scores AS (
    SELECT 'scorecard_v8' AS method, lead_id, priority_score AS score FROM fitted_scorecard
    UNION ALL SELECT 'saved_model', lead_id, round(logit, 9) FROM saved_model_predictions
), placed AS (
    SELECT feature AS segment, category AS segment_value, method, label,
           row_number() OVER (PARTITION BY feature, category, method ORDER BY score DESC, lead_id) AS place,
           count(*) OVER (PARTITION BY feature, category, method) AS n
    FROM scores JOIN context_values USING (lead_id) JOIN stratified_split USING (lead_id)
    WHERE split = 'test' AND category IS NOT NULL
)
SELECT segment, segment_value, method, n, avg(label) AS overall_rate,
       avg(label) FILTER (place <= n // 10) AS top10_rate, top10_rate / nullif(overall_rate, 0) AS top10_lift,
       avg(label) FILTER (place <= n // 5) AS top20_rate, top20_rate / nullif(overall_rate, 0) AS top20_lift
FROM placed
WHERE n >= 20
GROUP BY segment, segment_value, method, n
