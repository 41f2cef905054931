WITH relationships(column_name, table_name) AS (
    VALUES ('owner_id', 'crm_users'), ('manager_id', 'crm_users'),
           ('account_id', 'crm_accounts'), ('converted_account_id', 'crm_accounts'),
           ('converted_contact_id', 'crm_contacts'),
           ('opportunity_id', 'crm_opportunities'), ('converted_opportunity_id', 'crm_opportunities'),
           ('lead_source_id', 'crm_leads'), ('order_id', 'crm_orders'),
           ('who_id', 'crm_leads'), ('who_id', 'crm_contacts'),
           ('what_id', 'crm_accounts'), ('what_id', 'crm_opportunities')
)
SELECT table_name, column_name, value AS key_value, count(*) AS row_count
FROM raw_cells
ANTI JOIN (SELECT column_name, id AS value FROM raw_records JOIN relationships USING (table_name))
    USING (column_name, value)
WHERE value IS NOT NULL AND column_name IN (SELECT column_name FROM relationships)
GROUP BY ALL
