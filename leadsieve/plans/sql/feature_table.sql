WITH raised AS (
    SELECT * EXCLUDE (owner_department) REPLACE (
           IF(days_since_last_task_created < 0, 0, days_since_last_task_created) AS days_since_last_task_created,
           IF(days_since_last_task_activity < 0, 0, days_since_last_task_activity) AS days_since_last_task_activity)
    FROM model_ready
)
SELECT * EXCLUDE (lead_is_converted),
       coalesce(open_task_count / nullif(task_count, 0), 0) AS open_task_ratio,
       coalesce(closed_task_count / nullif(task_count, 0), 0) AS closed_task_ratio,
       coalesce(high_priority_task_count / nullif(task_count, 0), 0) AS high_priority_task_ratio,
       coalesce(task_count / nullif(lead_age_days + 1, 0), 0) AS task_velocity,
       coalesce(high_priority_task_count / nullif(lead_age_days + 1, 0), 0) AS high_priority_velocity,
       coalesce(task_count / nullif(owner_tenure_days + 1, 0), 0) AS task_count_per_owner_day,
       task_count / (IF(owner_tenure_days < 0, 0, owner_tenure_days) + 1) AS task_count_per_owner_day_clean,
       coalesce(1 / (1 + days_since_last_task_activity), 0) AS task_activity_recency_score,
       coalesce(1 / (1 + days_since_last_task_created), 0) AS task_created_recency_score,
       CASE WHEN lead_age_days BETWEEN 0 AND 30 THEN '0_30'
            WHEN lead_age_days BETWEEN 31 AND 90 THEN '31_90'
            WHEN lead_age_days BETWEEN 91 AND 180 THEN '91_180'
            WHEN lead_age_days BETWEEN 181 AND 365 THEN '181_365'
            WHEN lead_age_days BETWEEN 366 AND 730 THEN '366_730'
            WHEN lead_age_days BETWEEN 731 AND 2000 THEN '730_plus' END AS lead_age_bucket,
       CASE WHEN owner_tenure_days BETWEEN 0 AND 30 THEN '0_30'
            WHEN owner_tenure_days BETWEEN 31 AND 90 THEN '31_90'
            WHEN owner_tenure_days BETWEEN 91 AND 180 THEN '91_180'
            WHEN owner_tenure_days BETWEEN 181 AND 365 THEN '181_365'
            WHEN owner_tenure_days BETWEEN 366 AND 730 THEN '366_730'
            WHEN owner_tenure_days BETWEEN 731 AND 3000 THEN '730_plus' END AS owner_tenure_bucket,
       CASE WHEN task_count = 0 THEN '0' WHEN task_count <= 2 THEN '1_2' WHEN task_count <= 5 THEN '3_5'
            WHEN task_count <= 10 THEN '6_10' WHEN task_count <= 100 THEN '10_plus' END AS task_count_bucket,
       lead_is_converted
FROM raised
