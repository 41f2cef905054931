SELECT who_id AS lead_id,
       count(*) AS task_count,
       count(*) FILTER (is_closed IS NOT TRUE) AS open_task_count,
       count(*) FILTER (is_closed) AS closed_task_count,
       count(*) FILTER (lower(priority) = 'high') AS high_priority_task_count,
       max(created_date) AS last_task_created_date,
       max(activity_date) AS last_task_activity_date
FROM typed_tasks
WHERE who_id IS NOT NULL
GROUP BY who_id
