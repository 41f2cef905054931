-- Every primary row with its task rollup and the cells of its owner and account.
WITH main AS (
    SELECT upload_primary_rows.*, cell, names,
           IF('lead_id' IN names, cell['lead_id'], cell['who_id']) AS task_key,
           IF('converted_account_id' IN names, cell['converted_account_id'], cell['account_id']) AS account_key
    FROM upload_primary_rows JOIN upload_rows USING (file_name, line_no, role) JOIN upload_columns USING (role)
), sides AS (
    SELECT role, cell,
           CASE role WHEN 'user' THEN IF('lead_owner_id' IN names, cell['lead_owner_id'], cell['user_id'])
                     ELSE IF('account_id' IN names, cell['account_id'], cell['converted_account_id']) END AS side_key
    FROM upload_rows JOIN upload_columns USING (role)
    QUALIFY row_number() OVER (PARTITION BY role, side_key ORDER BY file_name, line_no) = 1
)
SELECT main.*, tasks, owner.cell AS owner, account.cell AS account
FROM main
LEFT JOIN upload_task_rollup tasks ON tasks.lead_id = task_key
LEFT JOIN (FROM sides WHERE role = 'user') owner ON owner.side_key = lead_owner_id
LEFT JOIN (FROM sides WHERE role = 'account') account ON account.side_key = account_key
