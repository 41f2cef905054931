SELECT who_id,
       CASE left(who_id, 3) WHEN '00Q' THEN 'lead' WHEN '003' THEN 'contact' ELSE 'other' END AS person_type,
       count(DISTINCT task_id) AS task_count,
       count(DISTINCT event_id) AS event_count,
       coalesce(sum(duration_minutes), 0)::BIGINT AS meeting_minutes,
       count(DISTINCT created_date) AS active_days,
       min(created_date) AS first_activity_date,
       max(created_date) AS last_activity_date
FROM (SELECT who_id, id AS task_id, created_date FROM typed_tasks
      UNION ALL BY NAME
      SELECT event_who_id AS who_id, event_id, event_created_date AS created_date, duration_minutes FROM clean_events)
WHERE who_id IS NOT NULL
GROUP BY who_id
