WITH accounts AS (
    SELECT DISTINCT * REPLACE (
           try_cast(regexp_extract(created_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS created_date,
           CASE WHEN lower(is_active) IN ('true', '1', 'yes') THEN true
                WHEN lower(is_active) IN ('false', '0', 'no') THEN false END AS is_active)
           RENAME (account_number AS number)
    FROM crm_accounts
), sources AS (
    SELECT *, count(lead_source) OVER (PARTITION BY account_id, lead_source) AS frequency FROM typed_contacts
), per_account AS (
    SELECT account_id,
           count(*) AS contact_count,
           count(*) FILTER (is_primary) AS primary_contact_count,
           count(DISTINCT department) AS unique_contact_departments,
           count(DISTINCT title) AS unique_contact_titles,
           first(lead_source ORDER BY frequency DESC, lead_source) AS lead_source_contact_mode,
           max(created_date) AS last_contact_created_date
    FROM sources
    GROUP BY ALL
)
SELECT * FROM (SELECT COLUMNS('(.*)') AS 'account_\1' FROM accounts) LEFT JOIN per_account USING (account_id)
