"""Per-lead feature engineering for the CRM master, the raw lead table and external lead lists."""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame

from leadsieve.columns import (
    CATEGORICAL_FEATURES,
    CONVERTED,
    DAY_COUNTS,
    LEAD_ID,
    NUMERIC_FEATURES,
    TASK_COUNTS,
    TASK_DATES,
    TASK_RECENCY_DAYS,
)
from leadsieve.functions.expressions import with_columns, literal, project
from leadsieve.functions.numeric import (
    at_least_zero,
    bin_label,
    days_between,
    safe_divide,
)
from leadsieve.functions.parsing import to_date, to_number
from leadsieve.functions.schema import (
    move_column_to_end,
    existing_columns,
    require_columns,
)
from leadsieve.functions.text import label_or_unknown
from leadsieve.runtime import checkpoint_measured

FEATURE_INPUTS = (LEAD_ID, *CATEGORICAL_FEATURES, *TASK_COUNTS, *DAY_COUNTS, CONVERTED)

# Bucket labels mapped to their inclusive upper bounds.
DAY_BUCKETS = {"0_30": 30, "31_90": 90, "91_180": 180, "181_365": 365, "366_730": 730}
AGE_BUCKETS = {**DAY_BUCKETS, "730_plus": 2000}
TENURE_BUCKETS = {**DAY_BUCKETS, "730_plus": 3000}
TASK_COUNT_BUCKETS = {"0": 0, "1_2": 2, "3_5": 5, "6_10": 10, "10_plus": 100}

RATIO_AND_RATE_FEATURES = {
    "open_task_ratio": safe_divide("open_task_count", "task_count"),
    "closed_task_ratio": safe_divide("closed_task_count", "task_count"),
    "high_priority_task_ratio": safe_divide("high_priority_task_count", "task_count"),
    "task_velocity": safe_divide("task_count", "lead_age_days + 1"),
    "high_priority_velocity": safe_divide(
        "high_priority_task_count", "lead_age_days + 1"
    ),
}
TASKS_PER_OWNER_DAY = safe_divide("task_count", "owner_tenure_days + 1")

# Columns from build_contact_features that are used as model inputs.
CONTACT_NUMERIC_FEATURES = (
    "lead_age_days",
    "name_length",
    "company_length",
    "is_owner_present",
)
CONTACT_CATEGORICAL_FEATURES = ("status", "lead_source", "email_domain")


def feature_table(master: DataFrame, *, signed_task_gaps: bool = False) -> DataFrame:
    """Build the feature table from a master or model-ready table, with the label as the last column."""
    inputs_df = project(
        require_columns(master, FEATURE_INPUTS, "The lead master"), *FEATURE_INPUTS
    )
    return move_column_to_end(
        with_features(inputs_df, signed_task_gaps=signed_task_gaps), CONVERTED
    )


def with_features(master: DataFrame, *, signed_task_gaps: bool = False) -> DataFrame:
    """Add ratio, rate, recency score and bucket features. Requires no shuffle.

    Days since the last task are clipped at 0 unless ``signed_task_gaps`` is set.
    """
    return with_columns(
        master,
        **(
            {}
            if signed_task_gaps
            else {name: at_least_zero(name) for name in TASK_RECENCY_DAYS}
        ),
        **RATIO_AND_RATE_FEATURES,
        task_count_per_owner_day=TASKS_PER_OWNER_DAY,
        task_count_per_owner_day_clean=f"task_count / ({at_least_zero('owner_tenure_days')} + 1)",
        task_activity_recency_score=safe_divide(
            "1", f"1 + {at_least_zero('days_since_last_task_activity')}"
        ),
        task_created_recency_score=safe_divide(
            "1", f"1 + {at_least_zero('days_since_last_task_created')}"
        ),
        lead_age_bucket=bin_label("lead_age_days", AGE_BUCKETS),
        owner_tenure_bucket=bin_label("owner_tenure_days", TENURE_BUCKETS),
        task_count_bucket=bin_label("task_count", TASK_COUNT_BUCKETS),
    )


def prepare_model_inputs(features_df: DataFrame) -> DataFrame:
    """Clip owner tenure at 0 for modeling. It is negative when the owner was hired after the lead was created."""
    return with_columns(
        features_df,
        **{
            name: at_least_zero(name)
            for name in existing_columns(features_df, ["owner_tenure_days"])
        },
    )


def build_contact_features(leads_df: DataFrame, as_of: datetime.date) -> DataFrame:
    """Build features from the raw lead table alone, as of the given date. An unknown lead age is -1."""
    return project(
        leads_df.withColumnRenamed("id", LEAD_ID),
        LEAD_ID,
        "status",
        "lead_source",
        lead_age_days=f"coalesce({days_between(to_date('created_date'), literal(as_of))}, -1)",
        name_length="length(concat_ws('', first_name, ' ', last_name))",
        company_length="coalesce(length(company), 0)",
        email_domain="coalesce(substring_index(email, '@', -1), 'unknown')",
        is_owner_present="int(owner_id IS NOT NULL)",
        has_email="int(email IS NOT NULL)",
        has_phone="int(phone IS NOT NULL)",
    )


def fill_missing_features(df: DataFrame) -> DataFrame:
    """Impute blank or missing values in all 20 features: ``Unknown`` if categorical and 0 if numeric."""
    return with_columns(
        df,
        **{
            name: label_or_unknown(_column_or_null(df, name))
            for name in CATEGORICAL_FEATURES
        },
        **{
            name: f"coalesce(double({_column_or_null(df, name)}), 0D)"
            for name in NUMERIC_FEATURES
        },
    )


def complete_features(
    df: DataFrame, store: Callable[..., tuple[DataFrame, dict]] = checkpoint_measured
) -> DataFrame:
    """Populate all 20 features for an external list with canonical column names, preserving its other columns.

    A ratio, rate or recency column is derived only if it is missing or entirely null. A partially populated column
    is treated as the source's own metric, and its nulls become 0. The list is parsed once; ``store`` materializes
    the result and computes its aggregates.
    """
    parsed_df = with_columns(
        df,
        **{
            name: to_number(f"string({name})")
            for name in existing_columns(df, NUMERIC_FEATURES)
        },
        **{
            name: to_date(f"string({name})")
            for name in existing_columns(df, TASK_DATES)
        },
    )
    derived_exprs = {
        **RATIO_AND_RATE_FEATURES,
        "task_count_per_owner_day_clean": TASKS_PER_OWNER_DAY,
    }
    parsed_df, max_values = store(
        parsed_df,
        **{
            name: f"max({_column_or_null(df, name)})"
            for name in (*derived_exprs, *TASK_RECENCY_DAYS, *TASK_DATES)
        },
    )
    for recency_column, date_column in zip(TASK_RECENCY_DAYS, TASK_DATES, strict=True):
        if max_values[date_column] is not None:
            derived_exprs[recency_column] = (
                f"coalesce(double(datediff(DATE{literal(max_values[date_column])}, {date_column})), 0D)"
            )
    return with_columns(
        fill_missing_features(parsed_df),
        **{
            name: expr
            for name, expr in derived_exprs.items()
            if max_values[name] is None
        },
    )


def _column_or_null(df: DataFrame, name: str) -> str:
    return name if name in df.columns else "string(NULL)"
