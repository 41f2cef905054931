WITH placed AS (
    SELECT lead_id, feature,
           IF(value IS NULL, 0, (rank() OVER (PARTITION BY feature ORDER BY value)
               + count(*) OVER (PARTITION BY feature ORDER BY value))
               / 2 / count(value) OVER (PARTITION BY feature)) AS p
    FROM feature_values
), blocks AS (
    SELECT lead_id,
           sum(equal * p) FILTER (block = 'engagement') AS engagement_score,
           sum(equal * (1 - p)) FILTER (block = 'urgency') AS urgency_score,
           sum(equal * p) FILTER (block = 'strength') AS activity_strength_score,
           round(50 * engagement_score + 30 * urgency_score + 20 * activity_strength_score, 9) AS priority_score
    FROM placed JOIN scorecard_weights USING (feature)
    GROUP BY lead_id
)
SELECT blocks.*, priority_bucket, recommended_action, lead_is_converted
FROM blocks
JOIN feature_table USING (lead_id)
JOIN priority_buckets ON priority_score > above AND priority_score <= up_to
