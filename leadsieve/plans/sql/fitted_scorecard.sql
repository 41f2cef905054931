WITH inputs AS (
    SELECT lead_id, feature,
           coalesce(rate, (SELECT avg(label) FROM stratified_split WHERE split = 'train')) AS value
    FROM context_values LEFT JOIN target_encodings USING (feature, category)
    UNION ALL
    FROM feature_values
), probes AS (
    SELECT *, IF(split = 'train', value, NULL) AS trained,
           coalesce(value, min(trained) OVER (PARTITION BY feature), 0) AS probe
    FROM inputs JOIN stratified_split USING (lead_id)
), placed AS (
    SELECT *, coalesce(count(trained) OVER (PARTITION BY feature ORDER BY probe)
                       / nullif(count(trained) OVER (PARTITION BY feature), 0), (probe >= 0)::DOUBLE) AS p
    FROM probes
), blocks AS (
    SELECT lead_id, split, label,
           max(p) FILTER (feature = 'status') AS status_context_score,
           max(p) FILTER (feature = 'lead_source') AS lead_source_context_score,
           max(p) FILTER (feature = 'owner_role') AS owner_role_context_score,
           sum(context * p) FILTER (block = 'context') AS context_score,
           sum(context * p) FILTER (block = 'engagement') AS engagement_score,
           sum(context * (1 - p)) FILTER (block = 'urgency') AS urgency_score,
           sum(context * p) FILTER (block = 'strength') AS activity_strength_score,
           round(40 * context_score + 30 * urgency_score + 20 * engagement_score + 10 * activity_strength_score, 9)
               AS priority_score
    FROM placed JOIN scorecard_weights USING (feature)
    GROUP BY lead_id, split, label
), ranked AS (
    SELECT *, count(*) FILTER (split = 'train') OVER (ORDER BY priority_score)
              / count(*) FILTER (split = 'train') OVER () AS priority_percentile
    FROM blocks
)
SELECT ranked.*, priority_bucket, recommended_action
FROM ranked
JOIN priority_buckets ON 100 * priority_percentile > above AND 100 * priority_percentile <= up_to
