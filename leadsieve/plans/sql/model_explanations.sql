WITH worded AS (
    SELECT lead_id, term, contribution,
           CASE WHEN NOT is_number THEN upper(friendly_feature[1]) || friendly_feature[2:] || ' = ' || category
                WHEN contribution >= 0
                    THEN IF(feature LIKE '%days%', 'Lower ', 'Higher ') || friendly_feature || ' increased priority'
                ELSE IF(feature LIKE '%days%', 'Higher ', 'Lower ') || friendly_feature || ' reduced priority'
           END AS wording
    FROM term_contributions JOIN global_feature_importance USING (term)
    WHERE feature != 'lead_owner_id' AND (is_number OR contribution > 0)
), reasons AS (
    SELECT lead_id, array_agg(wording ORDER BY contribution DESC, term)[:3] AS reason FROM worded GROUP BY ALL
)
SELECT lead_id, logit AS xai_logit, model_probability AS xai_probability,
       coalesce(reason[1], 'No strong positive driver detected') AS reason_1,
       coalesce(reason[2], '') AS reason_2,
       coalesce(reason[3], '') AS reason_3,
       'This lead is ranked higher because '
           || lower(CASE len(reason) WHEN 3 THEN format('{}, {}, and {}', reason_1, reason_2, reason_3)
                                     WHEN 2 THEN format('{} and {}', reason_1, reason_2) ELSE reason_1 END)
           || '.' AS xai_summary
FROM saved_model_predictions LEFT JOIN reasons USING (lead_id)
