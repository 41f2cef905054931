-- The rule scorecard, with reasons and rank of lead_list.
WITH with_context AS (
    SELECT * EXCLUDE (lead_owner_id) REPLACE (
           CASE lower(status) WHEN 'qualified' THEN 0.90 WHEN 'working' THEN 0.75 WHEN 'open' THEN 0.65
                WHEN 'nurturing' THEN 0.40 ELSE 0.55 END::DOUBLE AS status,
           CASE lower(lead_source) WHEN 'partner referral' THEN 0.90 WHEN 'event' THEN 0.85 WHEN 'inbound' THEN 0.78
                WHEN 'web' THEN 0.75 WHEN 'trade show' THEN 0.70 WHEN 'outbound' THEN 0.50 ELSE 0.55
           END::DOUBLE AS lead_source,
           CASE lower(owner_role) WHEN 'ae' THEN 0.88 WHEN 'bdr' THEN 0.72 WHEN 'sdr' THEN 0.68 ELSE 0.55
           END::DOUBLE AS owner_role)
    FROM completed_list
), placed AS (
    SELECT text_key, number_key, feature,
           rank() OVER (PARTITION BY feature ORDER BY value)
               + count(*) OVER (PARTITION BY feature ORDER BY value) AS numerator,
           2 * count(*) OVER (PARTITION BY feature) AS denominator,
           IF(feature IN ('status', 'lead_source', 'owner_role'), value, numerator / denominator) AS p
    FROM with_context UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (text_key, number_key))))
), blocks AS (
    SELECT text_key, number_key,
           max(p) FILTER (feature = 'status') AS status_context_score,
           max(p) FILTER (feature = 'lead_source') AS lead_source_context_score,
           max(p) FILTER (feature = 'owner_role') AS owner_role_context_score,
           sum(rules * p) FILTER (block = 'context') AS context_score,
           sum(rules * p) FILTER (block = 'engagement') AS engagement_score,
           sum(rules * (1 - p)) FILTER (block = 'urgency') AS urgency_score,
           sum(rules * p) FILTER (block = 'strength') AS activity_strength_score,
           round(35 * context_score + 30 * urgency_score + 20 * engagement_score + 15 * activity_strength_score, 9)
               AS priority_score
    FROM placed JOIN scorecard_weights USING (feature)
    GROUP BY text_key, number_key
), signals(number, feature, wording) AS (
    VALUES (1, 'days_since_last_task_activity', 'lower days since last task activity'),
           (2, 'days_since_last_task_created', 'lower days since last task created'),
           (3, 'task_activity_recency_score', 'higher task activity recency score'),
           (4, 'task_created_recency_score', 'higher task created recency score'),
           (5, 'closed_task_count', 'higher closed task count'),
           (6, 'high_priority_task_count', 'higher high priority task count'),
           (7, 'task_velocity', 'higher task velocity'),
           (8, 'high_priority_velocity', 'higher high priority velocity'),
           (9, 'task_count_per_owner_day_clean', 'higher task count per owner day'),
           (10, 'lead_source', 'higher lead source context score'),
           (11, 'owner_role', 'higher owner role context score')
), reasons AS (
    SELECT text_key, number_key,
           array_agg(wording || ' increased priority'
                     ORDER BY IF(number <= 2, denominator - numerator, numerator) DESC, number) AS reason
    FROM placed JOIN signals USING (feature)
    GROUP BY ALL
), ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 / count(*) OVER ()
                  AS priority_percentile
    FROM blocks
    WINDOW by_score AS (ORDER BY priority_score)
)
SELECT * EXCLUDE (above, up_to, reason),
       reason[1] AS reason_1, reason[2] AS reason_2, reason[3] AS reason_3,
       format('This lead is ranked higher because {}, {}, and {}.', reason_1, reason_2, reason_3) AS xai_summary,
       priority_score / 100 AS model_probability,
       row_number() OVER (ORDER BY priority_score DESC, text_key, number_key) AS rank
FROM completed_list
JOIN ranked USING (text_key, number_key)
JOIN reasons USING (text_key, number_key)
JOIN priority_buckets ON 100 * priority_percentile > above AND 100 * priority_percentile <= up_to
