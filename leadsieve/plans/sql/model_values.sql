-- One row per lead and canonical feature, as models see them.
SELECT lead_id, feature, true AS is_number, IF(feature = 'owner_tenure_days' AND value < 0, 0, value) AS number
FROM feature_values
WHERE feature NOT IN ('task_count_per_owner_day', 'lead_is_converted')
UNION ALL BY NAME
SELECT lead_id, feature, false AS is_number, text
FROM feature_table UNPIVOT INCLUDE NULLS (text FOR feature IN (status, lead_source, lead_owner_id, owner_role))
