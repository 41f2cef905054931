SELECT file_name, line_no, lead_id, name, company, lead_owner_id, tasks.* EXCLUDE (lead_id),
       owner['owner_role'] AS owner_role, owner['owner_department'] AS owner_department,
       account['name'] AS name_account, account['industry'] AS industry_account,
       account['lead_owner_id'] AS lead_owner_id_account
FROM upload_joined_rows
