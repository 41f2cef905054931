SELECT * REPLACE (
       try_cast(regexp_extract(hire_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS hire_date,
       CASE WHEN lower(is_active) IN ('true', '1', 'yes') THEN true
            WHEN lower(is_active) IN ('false', '0', 'no') THEN false END AS is_active)
FROM crm_users
