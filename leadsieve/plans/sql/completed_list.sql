-- The 20 features of lead_list, whose rows are keyed by (text_key, number_key) and whose other columns are text.
WITH with_all_columns AS (
    FROM lead_list
    UNION ALL BY NAME
    SELECT unnest(NULL::STRUCT(
        status TEXT, lead_source TEXT, lead_owner_id TEXT, owner_role TEXT,
        task_count TEXT, open_task_count TEXT, closed_task_count TEXT, high_priority_task_count TEXT,
        lead_age_days TEXT, owner_tenure_days TEXT,
        days_since_last_task_created TEXT, days_since_last_task_activity TEXT,
        open_task_ratio TEXT, closed_task_ratio TEXT, high_priority_task_ratio TEXT,
        task_velocity TEXT, high_priority_velocity TEXT, task_count_per_owner_day_clean TEXT,
        task_activity_recency_score TEXT, task_created_recency_score TEXT,
        last_task_created_date TEXT, last_task_activity_date TEXT))
    WHERE false
), texts AS (
    SELECT text_key, number_key,
           regexp_replace(COLUMNS(lambda name: name NOT SIMILAR TO '.*_(key|date)|row_id'),
                          '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
           try_cast(regexp_extract(COLUMNS('_date$'), '^\d{4}-\d\d-\d\d$') AS DATE)
    FROM with_all_columns
), numbers AS (
    SELECT text_key, number_key, last_task_created_date, last_task_activity_date,
           coalesce(nullif(COLUMNS(['status', 'lead_source', 'lead_owner_id', 'owner_role']), ''), 'Unknown'),
           list_filter([try_cast(regexp_extract(COLUMNS('(count|ratio|velocity|score|clean)$|days'),
                                                '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)],
                       lambda number: isfinite(number))[1]
    FROM texts
), derived AS (
    SELECT * REPLACE (
           IF(count(open_task_ratio) OVER () > 0, open_task_ratio,
              open_task_count / nullif(task_count, 0)) AS open_task_ratio,
           IF(count(closed_task_ratio) OVER () > 0, closed_task_ratio,
              closed_task_count / nullif(task_count, 0)) AS closed_task_ratio,
           IF(count(high_priority_task_ratio) OVER () > 0, high_priority_task_ratio,
              high_priority_task_count / nullif(task_count, 0)) AS high_priority_task_ratio,
           IF(count(task_velocity) OVER () > 0, task_velocity,
              task_count / nullif(coalesce(lead_age_days, 0) + 1, 0)) AS task_velocity,
           IF(count(high_priority_velocity) OVER () > 0, high_priority_velocity,
              high_priority_task_count / nullif(coalesce(lead_age_days, 0) + 1, 0)) AS high_priority_velocity,
           IF(count(task_count_per_owner_day_clean) OVER () > 0, task_count_per_owner_day_clean,
              task_count / nullif(coalesce(owner_tenure_days, 0) + 1, 0)) AS task_count_per_owner_day_clean,
           IF(count(days_since_last_task_created) OVER () > 0, days_since_last_task_created,
              max(last_task_created_date) OVER () - last_task_created_date) AS days_since_last_task_created,
           IF(count(days_since_last_task_activity) OVER () > 0, days_since_last_task_activity,
              max(last_task_activity_date) OVER () - last_task_activity_date) AS days_since_last_task_activity)
    FROM numbers
)
SELECT text_key, number_key, status, lead_source, lead_owner_id, owner_role,
       coalesce(COLUMNS('count$|days'), 0), coalesce(COLUMNS('(ratio|velocity|clean|score)$'), 0)
FROM derived
