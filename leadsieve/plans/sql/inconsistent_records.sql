SELECT 'crm_leads' AS table_name, lead_id AS id, 'conversion_link' AS rule
FROM clean_leads
WHERE lead_is_converted = (converted_account_id IS NULL)
UNION
SELECT 'crm_tasks', id, 'closed_status'
FROM typed_tasks
WHERE is_closed = (lower(regexp_replace(status, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) != 'completed')
UNION
SELECT 'crm_events', id, 'ends_before_start' FROM typed_events WHERE end_datetime < start_datetime
UNION
SELECT 'crm_opportunities', id, 'stage_probability'
FROM (SELECT *, lower(regexp_replace(stage_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS stage
      FROM crm_opportunities)
WHERE stage = 'closed won' AND probability != 100
   OR stage = 'closed lost' AND probability != 0
   OR stage NOT IN ('closed won', 'closed lost') AND (probability < 1 OR probability > 99)
UNION
SELECT 'crm_orders', id, 'effective_before_created'
FROM crm_orders
WHERE try_cast(regexp_extract(effective_date, '^\d{4}-\d\d-\d\d$') AS DATE)
    < try_cast(regexp_extract(created_date, '^\d{4}-\d\d-\d\d$') AS DATE)
