WITH leads AS (
    SELECT lead_id, account_id AS account, lead_created_date AS born
    FROM account_matches JOIN clean_leads USING (lead_id)
)
SELECT lead_id, account AS account_id,
       (SELECT count(DISTINCT id) FROM typed_contacts WHERE account_id = account AND created_date < born)
           AS earlier_contact_count,
       (SELECT count(DISTINCT id) FROM typed_events WHERE what_id = account AND created_date < born)
           AS earlier_event_count,
       born - (SELECT max(created_date) FROM typed_events WHERE what_id = account AND created_date < born)
           AS days_since_earlier_event
FROM leads
