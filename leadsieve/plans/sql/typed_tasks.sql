SELECT * REPLACE (
       try_cast(regexp_extract(created_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS created_date,
       try_cast(regexp_extract(activity_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS activity_date,
       CASE WHEN lower(is_closed) IN ('true', '1', 'yes') THEN true
            WHEN lower(is_closed) IN ('false', '0', 'no') THEN false END AS is_closed)
FROM crm_tasks
