SELECT feature, block, equal::DOUBLE AS equal, context::DOUBLE AS context, rules::DOUBLE AS rules
FROM (VALUES
    ('status', 'context', NULL, 0.45, 0.40),
    ('lead_source', 'context', NULL, 0.35, 0.35),
    ('owner_role', 'context', NULL, 0.20, 0.25),
    ('days_since_last_task_activity', 'urgency', 1 / 3, 0.45, 0.45),
    ('days_since_last_task_created', 'urgency', 1 / 3, 0.35, 0.35),
    ('lead_age_days', 'urgency', 1 / 3, 0.20, 0.20),
    ('task_count', 'engagement', NULL, 0.25, 0.22),
    ('high_priority_task_count', 'engagement', NULL, 0.20, 0.16),
    ('open_task_count', 'engagement', NULL, 0.15, 0.16),
    ('closed_task_count', 'engagement', NULL, 0.15, 0.16),
    ('task_activity_recency_score', 'engagement', 1 / 7, 0.15, 0.15),
    ('task_created_recency_score', 'engagement', 1 / 7, 0.10, 0.15),
    ('open_task_ratio', 'engagement', 1 / 7, NULL, NULL),
    ('closed_task_ratio', 'engagement', 1 / 7, NULL, NULL),
    ('high_priority_task_ratio', 'engagement', 1 / 7, NULL, NULL),
    ('task_velocity', 'engagement', 1 / 7, NULL, NULL),
    ('high_priority_velocity', 'engagement', 1 / 7, NULL, NULL),
    ('task_velocity', 'strength', NULL, 0.40, 0.34),
    ('high_priority_velocity', 'strength', NULL, 0.25, 0.28),
    ('task_count_per_owner_day_clean', 'strength', 1 / 3, 0.20, 0.20),
    ('high_priority_task_ratio', 'strength', NULL, 0.15, NULL),
    ('high_priority_task_count', 'strength', 1 / 3, NULL, 0.18),
    ('task_count', 'strength', 1 / 3, NULL, NULL)
) weights(feature, block, equal, context, rules)
