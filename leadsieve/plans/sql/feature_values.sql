-- One row per lead and numeric column of the feature table.
SELECT lead_id, feature, value
FROM (SELECT lead_id, COLUMNS(lambda name: name NOT SIMILAR TO '.*_(id|bucket|source|role)|status')::DOUBLE
      FROM feature_table)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE lead_id)))
