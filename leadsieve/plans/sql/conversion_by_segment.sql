SELECT segment, segment_value, count(*) AS lead_count, count(*) / (SELECT count(*) FROM crm_leads) AS share,
       avg(label) AS conversion_rate
FROM (SELECT COLUMNS('^status$|^lead_source$|_bucket$|_converted$')::VARCHAR, lead_is_converted AS label
      FROM feature_table)
UNPIVOT INCLUDE NULLS (segment_value FOR segment IN (COLUMNS(* EXCLUDE label)))
GROUP BY segment, segment_value
