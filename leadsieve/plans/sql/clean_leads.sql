SELECT id AS lead_id,
       regexp_replace(COLUMNS(['first_name', 'last_name', 'company', 'email', 'phone', 'status', 'lead_source']),
                      '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
       owner_id AS lead_owner_id,
       try_cast(regexp_extract(created_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS lead_created_date,
       CASE WHEN lower(is_converted) IN ('true', '1', 'yes') THEN true
            WHEN lower(is_converted) IN ('false', '0', 'no') THEN false END AS lead_is_converted,
       converted_account_id, converted_contact_id, converted_opportunity_id
FROM crm_leads
