SELECT id AS lead_id, raw.status, raw.lead_source,
       coalesce(DATE '2026-01-01' - lead_created_date, -1) AS lead_age_days,
       length(concat(raw.first_name, ' ', raw.last_name))::INTEGER AS name_length,
       length(coalesce(raw.company, ''))::INTEGER AS company_length,
       coalesce(string_split(raw.email, '@')[-1], 'unknown') AS email_domain,
       (owner_id IS NOT NULL)::INTEGER AS is_owner_present,
       (raw.email IS NOT NULL)::INTEGER AS has_email,
       (raw.phone IS NOT NULL)::INTEGER AS has_phone
FROM crm_leads raw JOIN clean_leads ON id = lead_id
