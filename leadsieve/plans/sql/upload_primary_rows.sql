SELECT file_name, line_no, role, cell['lead_id'] AS lead_id, cell['name'] AS name, cell['company'] AS company,
       cell['status'] AS status, cell['lead_source'] AS lead_source, cell['lead_owner_id'] AS lead_owner_id,
       cell['lead_age_days'] AS lead_age_days, cell['owner_tenure_days'] AS owner_tenure_days,
       cell['converted_account_id'] AS converted_account_id
FROM (SELECT *, list_position(['opportunity', 'lead', 'account', 'contact', 'unknown'], role) AS choice
      FROM upload_rows)
QUALIFY choice = min(choice) OVER ()
