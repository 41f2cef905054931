SELECT lead_id, company, company_norm, status, lead_source,
       lead_owner_id, owner_role, owner_department, owner_is_active,
       task_count, open_task_count, closed_task_count, high_priority_task_count,
       account_id, account_number, account_owner_id, account_type, account_industry,
       account_annual_revenue, account_employee_count,
       account_billing_city, account_billing_state, account_billing_country,
       account_created_date, account_is_active::INTEGER AS account_is_active,
       coalesce(COLUMNS('contact_count$'), 0),
       unique_contact_departments, unique_contact_titles, lead_source_contact_mode,
       coalesce(COLUMNS('_(event|demo|meeting|onsite|qbr)_count$'), 0), last_contact_event_date,
       lead_age_days, owner_tenure_days, days_since_last_task_created, days_since_last_task_activity,
       lead_created_date - last_contact_created_date AS days_since_last_contact_created,
       lead_created_date - last_account_event_date AS days_since_last_account_event,
       lead_is_converted
FROM lead_master
JOIN (SELECT lead_id, company FROM clean_leads) USING (lead_id)
JOIN account_matches USING (lead_id)
LEFT JOIN account_contact_context USING (account_id)
LEFT JOIN account_event_features USING (account_id)
