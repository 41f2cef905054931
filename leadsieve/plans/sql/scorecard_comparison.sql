WITH scores AS (
    SELECT 'equal' AS method, lead_id, priority_score, priority_bucket FROM equal_scorecard
    UNION ALL SELECT 'rules', lead_id, priority_score, priority_bucket FROM crm_rule_ranking
    UNION ALL SELECT 'fitted', lead_id, priority_score, priority_bucket FROM fitted_scorecard
), placed AS (
    SELECT method, label, priority_bucket = fitted_bucket AS agrees,
           row_number() OVER (PARTITION BY method ORDER BY priority_score DESC, lead_id) AS position,
           count(*) OVER (PARTITION BY method) AS n,
           sum(1 - label) OVER (PARTITION BY method ORDER BY priority_score)
               - sum(1 - label) OVER (PARTITION BY method, priority_score) / 2 AS negatives_beaten
    FROM scores
    JOIN (SELECT lead_id, label, priority_bucket AS fitted_bucket FROM fitted_scorecard WHERE split = 'test')
        USING (lead_id)
), measured AS (
    SELECT method,
           sum(label * negatives_beaten) / nullif(sum(label) * sum(1 - label), 0) AS roc_auc,
           avg(label) FILTER (position <= greatest(n // 10, 1)) AS top_10_rate,
           top_10_rate / nullif(avg(label), 0) AS top_10_lift,
           sum(label) FILTER (position <= greatest(n // 10, 1)) / nullif(sum(label), 0) AS top_10_capture,
           avg(label) FILTER (position <= greatest(n // 5, 1)) AS top_20_rate,
           top_20_rate / nullif(avg(label), 0) AS top_20_lift,
           sum(label) FILTER (position <= greatest(n // 5, 1)) / nullif(sum(label), 0) AS top_20_capture,
           avg(agrees::INTEGER) AS bucket_agreement
    FROM placed
    GROUP BY method
)
SELECT *, row_number() OVER (ORDER BY top_10_lift DESC, roc_auc DESC, method)::INTEGER AS place FROM measured
