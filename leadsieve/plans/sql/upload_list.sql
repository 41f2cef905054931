-- The joined upload as it is scored: an added column counts only where no primary file has one of that name.
FROM (
    SELECT file_name AS text_key, line_no AS number_key, wanted,
           IF(wanted IN names, cell[wanted],
              coalesce(to_json(tasks) ->> wanted, IF(wanted = 'owner_role', owner[wanted], NULL), account[wanted]))
               AS value
    FROM (SELECT *, unnest(list_concat(names, json_keys(to_json(tasks)), ['owner_role'], map_keys(account))) AS wanted
          FROM upload_joined_rows)
)
PIVOT (first(value) FOR wanted IN (
    status, lead_source, lead_owner_id, owner_role,
    task_count, open_task_count, closed_task_count, high_priority_task_count,
    lead_age_days, owner_tenure_days, days_since_last_task_created, days_since_last_task_activity,
    open_task_ratio, closed_task_ratio, high_priority_task_ratio,
    task_velocity, high_priority_velocity, task_count_per_owner_day_clean,
    task_activity_recency_score, task_created_recency_score, last_task_created_date, last_task_activity_date
))
