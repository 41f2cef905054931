"""Column names shared by lead-level tables."""

LEAD_ID = "lead_id"

# The raw conversion flag (1, 0 or null) and the non-null label derived from it for training.
CONVERTED = "lead_is_converted"
LABEL = "label"

CONTEXT_FEATURES = ("status", "lead_source", "owner_role")
CATEGORICAL_FEATURES = ("status", "lead_source", "lead_owner_id", "owner_role")

TASK_COUNTS = (
    "task_count",
    "open_task_count",
    "closed_task_count",
    "high_priority_task_count",
)
TASK_DATES = ("last_task_created_date", "last_task_activity_date")
TASK_RECENCY_DAYS = ("days_since_last_task_created", "days_since_last_task_activity")
DAY_COUNTS = ("lead_age_days", "owner_tenure_days", *TASK_RECENCY_DAYS)
TASK_RATIOS = ("open_task_ratio", "closed_task_ratio", "high_priority_task_ratio")
VELOCITIES = ("task_velocity", "high_priority_velocity")
RECENCY_SCORES = ("task_activity_recency_score", "task_created_recency_score")

NUMERIC_FEATURES = (
    *TASK_COUNTS,
    *DAY_COUNTS,
    *TASK_RATIOS,
    *VELOCITIES,
    "task_count_per_owner_day_clean",
    *RECENCY_SCORES,
)

# The 20 canonical features: every scorecard and model reads some or all of them.
FEATURES = (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
FEATURE_BUCKETS = ("lead_age_bucket", "owner_tenure_bucket", "task_count_bucket")

CONTEXT_SCORES = tuple(f"{feature}_context_score" for feature in CONTEXT_FEATURES)
ACTIVITY_SCORES = ("engagement_score", "urgency_score", "activity_strength_score")
RECOMMENDATION_COLUMNS = ("priority_bucket", "recommended_action")
PRIORITY_COLUMNS = ("priority_score", "priority_percentile", *RECOMMENDATION_COLUMNS)
SCORECARD_COLUMNS = (
    *CONTEXT_SCORES,
    "context_score",
    *ACTIVITY_SCORES,
    *PRIORITY_COLUMNS,
)
REASON_COLUMNS = ("reason_1", "reason_2", "reason_3", "xai_summary")

# Columns that ranking appends to a lead list, after the feature columns.
RANKING_COLUMNS = (*SCORECARD_COLUMNS, "model_probability", *REASON_COLUMNS, "rank")
