WITH tasks AS (
    SELECT IF('lead_id' IN names, cell['lead_id'], cell['who_id']) AS lead_id,
           IF(count(cell['is_closed']) OVER () > 0,
              lower(cell['is_closed']) IN ('true', '1', 'yes', 'y', 'closed', 'done', 'complete'),
              regexp_matches(lower(cell['status']), 'closed|won|done|complete')) AS closed,
           cell['priority'] AS priority, cell['created_date'] AS created, cell['activity_date'] AS due
    FROM upload_rows JOIN upload_columns USING (role)
    WHERE role = 'task'
)
SELECT lead_id, count(*) AS task_count,
       count(*) FILTER (closed IS NOT TRUE) AS open_task_count,
       count(*) FILTER (closed) AS closed_task_count,
       count(*) FILTER (lower(priority) = 'high') AS high_priority_task_count,
       max(try_cast(regexp_extract(created, '^\d{4}-\d\d-\d\d$') AS DATE)) AS last_task_created_date,
       max(try_cast(regexp_extract(due, '^\d{4}-\d\d-\d\d$') AS DATE)) AS last_task_activity_date
FROM tasks
WHERE lead_id IS NOT NULL
GROUP BY lead_id
