SELECT lead_id, status, lead_source, lead_owner_id, lead_created_date,
       converted_account_id, converted_contact_id, converted_opportunity_id,
       role AS owner_role, department AS owner_department,
       is_active::INTEGER AS owner_is_active, hire_date AS owner_hire_date,
       coalesce(COLUMNS('task_count$'), 0), last_task_created_date, last_task_activity_date,
       max(lead_created_date) OVER () - lead_created_date AS lead_age_days,
       lead_created_date - hire_date AS owner_tenure_days,
       lead_created_date - last_task_created_date AS days_since_last_task_created,
       lead_created_date - last_task_activity_date AS days_since_last_task_activity,
       lead_is_converted::INTEGER AS lead_is_converted
FROM clean_leads
LEFT JOIN task_rollup USING (lead_id)
LEFT JOIN typed_users ON id = lead_owner_id
