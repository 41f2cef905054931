WITH meetings AS (
    SELECT what_id AS account_id, true AS direct, lower(type) AS kind, created_date
    FROM typed_events
    WHERE what_id LIKE '001%'
    UNION ALL
    SELECT account_id, false, lower(type), created_date
    FROM typed_events JOIN (SELECT DISTINCT id AS who_id, account_id FROM crm_contacts) USING (who_id)
)
SELECT account_id,
       count(*) FILTER (direct) AS account_event_count,
       count(*) FILTER (direct AND kind = 'demo') AS account_demo_count,
       count(*) FILTER (direct AND kind = 'meeting') AS account_meeting_count,
       count(*) FILTER (direct AND kind = 'onsite visit') AS account_onsite_count,
       count(*) FILTER (direct AND kind = 'qbr') AS account_qbr_count,
       count(*) FILTER (NOT direct) AS contact_event_count,
       count(*) FILTER (NOT direct AND kind = 'demo') AS contact_demo_count,
       count(*) FILTER (NOT direct AND kind = 'meeting') AS contact_meeting_count,
       count(*) FILTER (NOT direct AND kind = 'qbr') AS contact_qbr_count,
       max(created_date) FILTER (direct) AS last_account_event_date,
       max(created_date) FILTER (NOT direct) AS last_contact_event_date
FROM (SELECT DISTINCT id AS account_id FROM crm_accounts) LEFT JOIN meetings USING (account_id)
GROUP BY account_id
