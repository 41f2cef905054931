WITH headers AS (
    SELECT file_name, role, generate_subscripts(fields, 1)::INTEGER AS position, unnest(fields) AS header
    FROM upload_records JOIN upload_intake_summary USING (file_name)
    WHERE is_header AND state = 'usable'
), names(name, synonyms) AS (
    VALUES ('status', ['leadstatus', 'stage', 'leadstage']), ('lead_source', ['source', 'channel']),
           ('lead_owner_id', ['ownerid', 'assignedto', 'owner', 'rep']),
           ('owner_role', ['role', 'reprole', 'salesrole']),
           ('task_count', ['tasks']), ('open_task_count', ['opentasks']), ('closed_task_count', ['closedtasks']),
           ('high_priority_task_count', ['prioritytasks']),
           ('lead_age_days', ['agedays']), ('owner_tenure_days', ['tenuredays']),
           ('days_since_last_task_created', ['lasttaskcreateddays']),
           ('days_since_last_task_activity', ['lasttaskactivitydays']),
           ('open_task_ratio', []), ('closed_task_ratio', []), ('high_priority_task_ratio', []),
           ('task_velocity', []), ('high_priority_velocity', []),
           ('task_count_per_owner_day_clean', ['taskcountperownerday']),
           ('task_activity_recency_score', []), ('task_created_recency_score', []),
           ('lead_id', []), ('account_id', []), ('converted_account_id', []), ('user_id', []), ('who_id', []),
           ('company', []), ('company_norm', [])
)
SELECT file_name, position, header,
       CASE WHEN compared = 'id' AND role != 'unknown' THEN role || '_id'
            ELSE coalesce(name, regexp_replace(header, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) END AS canonical
FROM (SELECT *, regexp_replace(lower(header), '[^a-z0-9]', '', 'g') AS compared FROM headers)
LEFT JOIN (SELECT name, unnest(list_append(synonyms, replace(name, '_', ''))) AS compared FROM names) USING (compared)
