"""Human-readable reasons that explain a lead's rank."""

from pyspark.sql import DataFrame

from leadsieve.functions.expressions import (
    function_call,
    with_columns,
    literal,
    literal_list,
    named_struct,
)
from leadsieve.operators.weights import strength

REASON_COUNT = 3
TOP_SIGNALS = "_signals"
DEFAULT_REASON = "No strong positive driver detected"

# Fixed context scores are percentile-ranked into these columns to make them comparable with the other signals.
CONTEXT_PERCENTILE_COLUMNS = {
    strength(feature): f"_{feature}_standing"
    for feature in ("lead_source", "owner_role")
}

# Description of each rule scorecard signal. Ties are broken in favor of the earlier entry.
SIGNAL_DESCRIPTIONS = {
    strength("days_since_last_task_activity"): "lower days since last task activity",
    strength("days_since_last_task_created"): "lower days since last task created",
    strength("task_activity_recency_score"): "higher task activity recency score",
    strength("task_created_recency_score"): "higher task created recency score",
    strength("closed_task_count"): "higher closed task count",
    strength("high_priority_task_count"): "higher high priority task count",
    strength("task_velocity"): "higher task velocity",
    strength("high_priority_velocity"): "higher high priority velocity",
    strength("task_count_per_owner_day_clean"): "higher task count per owner day",
    CONTEXT_PERCENTILE_COLUMNS[
        strength("lead_source")
    ]: "higher lead source context score",
    CONTEXT_PERCENTILE_COLUMNS[
        strength("owner_role")
    ]: "higher owner role context score",
}

# Overrides for features whose display name cannot be derived from the column name.
FEATURE_DISPLAY_NAMES = {
    "lead_owner_id": "assigned owner",
    "task_count_per_owner_day_clean": "task intensity per owner day",
}


def select_top_signals(strengths: DataFrame) -> DataFrame:
    """Add ``TOP_SIGNALS``, the indices of the strongest signals. Indices are cheaper to shuffle than strings."""
    candidates = (
        named_struct(weakness=f"-{column}", number=str(index))
        for index, column in enumerate(SIGNAL_DESCRIPTIONS)
    )
    top_signals_expr = f"slice(sort_array({function_call('array', candidates)}), 1, {REASON_COUNT}).number"
    return with_columns(strengths, **{TOP_SIGNALS: top_signals_expr}).drop(
        *CONTEXT_PERCENTILE_COLUMNS.values()
    )


def signals_to_reasons(df: DataFrame) -> DataFrame:
    """Replace ``TOP_SIGNALS`` with three reason columns and a summary."""
    phrases_expr = f"array({literal_list(f'{description} increased priority' for description in SIGNAL_DESCRIPTIONS.values())})"
    reasons_expr = function_call(
        "array",
        (f"{phrases_expr}[{TOP_SIGNALS}[{index}]]" for index in range(REASON_COUNT)),
    )
    return with_reason_columns(with_columns(df, _reasons=reasons_expr)).drop(
        TOP_SIGNALS
    )


def with_reason_columns(df: DataFrame) -> DataFrame:
    """Replace the ``_reasons`` array (up to three items) with ``reason_1`` to ``reason_3`` and a summary sentence."""
    with_reasons = with_columns(
        df,
        reason_1=f"coalesce(get(_reasons, 0), {literal(DEFAULT_REASON)})",
        reason_2="coalesce(get(_reasons, 1), '')",
        reason_3="coalesce(get(_reasons, 2), '')",
    )
    reason_list_expr = """CASE size(_reasons) WHEN 3 THEN reason_1 || ', ' || reason_2 || ', and ' || reason_3
                                    WHEN 2 THEN reason_1 || ' and ' || reason_2 ELSE reason_1 END"""
    summary_expr = (
        f"'This lead is ranked higher because ' || lower({reason_list_expr}) || '.'"
    )
    return with_columns(with_reasons, xai_summary=summary_expr).drop("_reasons")


def feature_display_name(feature: str) -> str:
    """Return the user-facing name of a feature."""
    return FEATURE_DISPLAY_NAMES.get(feature) or feature.removesuffix(
        "_days"
    ).removesuffix("_score").replace("_", " ")


def format_numeric_reason(feature: str, increases_score: bool) -> str:
    """Describe a numeric feature's effect on a model's score. For day counts, lower is assumed to be better."""
    level = "Higher" if increases_score != ("days" in feature) else "Lower"
    return f"{level} {feature_display_name(feature)} {'increased' if increases_score else 'reduced'} priority"


def format_category_reason(feature: str, category: str) -> str:
    """Describe a categorical value that increases a model's score."""
    return f"{feature_display_name(feature).capitalize()} = {category}"
