SELECT row_id, '' AS text_key, row_id AS number_key,
       IF(COLUMNS(* EXCLUDE row_id) IN (FROM missing_markers), NULL, COLUMNS(* EXCLUDE row_id))
FROM (SELECT * RENAME (
          leadid AS lead_id, assigned_to AS lead_owner_id, stage AS status, channel AS lead_source,
          sales_role AS owner_role, tasks AS task_count, open_tasks AS open_task_count,
          closed_tasks AS closed_task_count, priority_tasks AS high_priority_task_count,
          age_days AS lead_age_days, tenure_days AS owner_tenure_days,
          last_task_created_days AS days_since_last_task_created,
          last_task_activity_days AS days_since_last_task_activity)
      FROM prospect_rows)
