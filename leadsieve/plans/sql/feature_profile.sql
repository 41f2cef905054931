SELECT column_name, lower(replace(column_type, 'VARCHAR', 'string')).replace('integer', 'int') AS data_type,
       count(*) AS row_count, count(*) - count(value) AS missing_count,
       100 * missing_count / row_count AS missing_pct,
       row_number() OVER (ORDER BY missing_count DESC, column_name)::INTEGER AS missing_rank
FROM (SELECT COLUMNS(* EXCLUDE lead_id)::VARCHAR FROM feature_table)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
JOIN (FROM (SELECT DISTINCT typeof(COLUMNS(*)) FROM feature_table)
      UNPIVOT (column_type FOR column_name IN (COLUMNS(*))))
    USING (column_name)
GROUP BY column_name, column_type
