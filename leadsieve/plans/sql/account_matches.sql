WITH names AS (
    SELECT id, is_lead, lower(regexp_replace(coalesce(name, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS name
    FROM (SELECT id, true AS is_lead, company AS name FROM crm_leads UNION SELECT id, false, name FROM crm_accounts)
), keyed AS (
    SELECT id, is_lead,
           regexp_replace(regexp_replace(name, '[^a-z0-9\s\v\x85\pZ]', '', 'g'), '[\s\v\x85\pZ]+', ' ', 'g') AS name
    FROM names
)
SELECT lead.id AS lead_id, lead.name AS company_norm,
       min(account.id) AS account_id, count(account.id) AS candidate_count
FROM (FROM keyed WHERE is_lead) lead
LEFT JOIN (FROM keyed WHERE NOT is_lead AND name != '') account ON lead.name = account.name
GROUP BY ALL
