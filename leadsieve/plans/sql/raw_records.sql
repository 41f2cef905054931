-- Every row of the nine raw tables, as JSON.
SELECT 'crm_leads' AS table_name, id, to_json(raw) AS record FROM crm_leads raw
UNION ALL SELECT 'crm_tasks', id, to_json(raw) FROM crm_tasks raw
UNION ALL SELECT 'crm_users', id, to_json(raw) FROM crm_users raw
UNION ALL SELECT 'crm_accounts', id, to_json(raw) FROM crm_accounts raw
UNION ALL SELECT 'crm_contacts', id, to_json(raw) FROM crm_contacts raw
UNION ALL SELECT 'crm_events', id, to_json(raw) FROM crm_events raw
UNION ALL SELECT 'crm_opportunities', id, to_json(raw) FROM crm_opportunities raw
UNION ALL SELECT 'crm_orders', id, to_json(raw) FROM crm_orders raw
UNION ALL SELECT 'crm_order_items', id, to_json(raw) FROM crm_order_items raw
