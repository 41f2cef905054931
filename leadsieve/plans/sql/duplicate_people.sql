WITH RECURSIVE held AS (
    SELECT id, lower(regexp_replace(email, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS detail
    FROM crm_contacts
    WHERE email LIKE '%@%'
    UNION
    SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS detail FROM crm_contacts WHERE length(detail) >= 7
), stars AS (
    SELECT id, min(id) OVER (PARTITION BY detail) AS other FROM held
), links AS (
    FROM stars UNION SELECT other, id FROM stars
), reached(id, origin) AS (
    SELECT id, id FROM crm_contacts WHERE id NOT IN (SELECT id FROM stars WHERE other < id)
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
), grouped AS (
    SELECT id, account_id, min(origin) AS group_id FROM reached JOIN crm_contacts USING (id) GROUP BY ALL
)
SELECT id AS contact_id, group_id, count(*) OVER own AS group_size, count(DISTINCT account_id) OVER own AS account_count
FROM grouped
WINDOW own AS (PARTITION BY group_id)
