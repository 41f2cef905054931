SELECT * REPLACE (
       try_cast(regexp_extract(start_datetime, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d$')
                AS TIMESTAMP) AS start_datetime,
       try_cast(regexp_extract(end_datetime, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d$')
                AS TIMESTAMP) AS end_datetime,
       try_cast(regexp_extract(created_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS created_date,
       CASE WHEN lower(is_all_day_event) IN ('true', '1', 'yes') THEN true
            WHEN lower(is_all_day_event) IN ('false', '0', 'no') THEN false END AS is_all_day_event)
FROM crm_events
