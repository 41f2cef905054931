SELECT count(*) AS lead_rows,
       (SELECT count(*) FROM crm_accounts) AS account_rows,
       count(account_id) AS matched,
       count(*) - count(account_id) AS unmatched,
       count(account_id) / nullif(count(*), 0) AS match_rate
FROM account_matches
