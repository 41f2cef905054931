-- One row per lead and context feature.
SELECT lead_id, feature, category
FROM feature_table UNPIVOT INCLUDE NULLS (category FOR feature IN (status, lead_source, owner_role))
