SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value NULLS LAST)::INTEGER AS place,
       value, count(*) AS lead_count
FROM lead_master
UNPIVOT INCLUDE NULLS (value FOR column_name IN (status, lead_source, lead_owner_id, owner_role, owner_department))
GROUP BY column_name, value
QUALIFY place <= 20
