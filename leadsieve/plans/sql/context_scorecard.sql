WITH blocks AS (
    SELECT lead_id,
           max(p) FILTER (feature = 'status') AS status_context_score,
           max(p) FILTER (feature = 'lead_source') AS lead_source_context_score,
           max(p) FILTER (feature = 'owner_role') AS owner_role_context_score,
           sum(context * p) FILTER (block = 'context') AS context_score,
           sum(context * p) FILTER (block = 'engagement') AS engagement_score,
           sum(context * (1 - p)) FILTER (block = 'urgency') AS urgency_score,
           sum(context * p) FILTER (block = 'strength') AS activity_strength_score,
           round(40 * context_score + 30 * urgency_score + 20 * engagement_score + 10 * activity_strength_score, 9)
               AS priority_score
    FROM context_percentiles JOIN scorecard_weights USING (feature)
    GROUP BY lead_id
), ranked AS (
    SELECT *, (rank() OVER (ORDER BY priority_score) + count(*) OVER (ORDER BY priority_score)) / 2 / count(*) OVER ()
                  AS priority_percentile
    FROM blocks
)
SELECT ranked.*, priority_bucket, recommended_action, lead_is_converted
FROM ranked
JOIN feature_table USING (lead_id)
JOIN priority_buckets ON 100 * priority_percentile > above AND 100 * priority_percentile <= up_to
