SELECT * REPLACE (
       try_cast(regexp_extract(created_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS created_date,
       CASE WHEN lower(is_primary) IN ('true', '1', 'yes') THEN true
            WHEN lower(is_primary) IN ('false', '0', 'no') THEN false END AS is_primary)
FROM crm_contacts
