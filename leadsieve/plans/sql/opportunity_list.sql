SELECT deal.id AS text_key, 0 AS number_key, lead_source, role AS owner_role
FROM crm_opportunities deal LEFT JOIN crm_users ON crm_users.id = owner_id
