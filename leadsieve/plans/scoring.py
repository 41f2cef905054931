"""Scorecard jobs over the CRM tables, plus the call lists and rollups derived from them."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from leadsieve.columns import (
    ACTIVITY_SCORES,
    CONTEXT_FEATURES,
    CONVERTED,
    FEATURES,
    LEAD_ID,
    RECOMMENDATION_COLUMNS,
    PRIORITY_COLUMNS,
    REASON_COLUMNS,
    SCORECARD_COLUMNS,
)
from leadsieve.functions.expressions import project, aggregate_by
from leadsieve.functions.schema import existing_columns
from leadsieve.operators import sales, score_reviews, scorecards, teams, views
from leadsieve.operators.distributions import build_percentile_table
from leadsieve.operators.features import (
    FEATURE_INPUTS,
    fill_missing_features,
    with_features,
)
from leadsieve.operators.weights import CONTEXT_SCORECARD
from leadsieve.plans.inputs import features_before, checkpointed_features
from leadsieve.runtime import checkpoint
from leadsieve.sources.crm import read_crm_tables, read_raw
from leadsieve.sources.outputs import OutputWriter
from leadsieve.sources.schemas import ACCOUNTS, OPPORTUNITIES, ORDERS, USERS
from leadsieve.sources.tables import read_table


def equal_scorecard_table(features: DataFrame) -> DataFrame:
    """Build the equal-weight scorecard in its output schema: features, scores and label."""
    scored = scorecards.equal_scorecard(features)
    return project(
        scored,
        LEAD_ID,
        *FEATURES,
        *ACTIVITY_SCORES,
        "priority_score",
        *RECOMMENDATION_COLUMNS,
        CONVERTED
    )


def context_scorecard_table(features: DataFrame) -> DataFrame:
    """Build the context scorecard from a feature table in its output schema: features, scores and label.

    Ratio, pace and recency features derive from count and day columns, so they are recomputed after the sort
    instead of being shuffled.
    """
    scored = scorecards.compute_context_scores(
        project(features, LEAD_ID, *FEATURES, CONVERTED)
    )
    ranked = scorecards.with_priority(
        project(scored, *FEATURE_INPUTS, *existing_columns(scored, SCORECARD_COLUMNS)),
        [LEAD_ID],
    )
    return project(
        with_features(ranked, signed_task_gaps=True),
        LEAD_ID,
        *FEATURES,
        *SCORECARD_COLUMNS,
        CONVERTED
    )


def context_priorities(features: DataFrame, *kept: str) -> DataFrame:
    """Compute the context score, percentile, bucket and action, passing only the ``kept`` columns through the sort."""
    scores = project(
        scorecards.compute_context_scores(features), LEAD_ID, "priority_score", *kept
    )
    return scorecards.with_priority(scores, [LEAD_ID])


def build_equal_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every lead on task activity only, write the scorecard and return its scores."""
    scorecard = equal_scorecard_table(checkpointed_features(spark, data_dir))
    return (
        OutputWriter(spark, output_dir)
        .table("equal_scorecard", scorecard)
        .drop(*FEATURES)
    )


def build_context_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    before: datetime.date | None = None,
) -> DataFrame:
    """Score every lead on context, urgency, engagement and activity, write the scorecard and return its scores.

    ``before`` backfills an earlier run, using only leads created and tasks exported before that date.
    """
    features = (
        features_before(spark, data_dir, before)
        if before
        else checkpointed_features(spark, data_dir)
    )
    return (
        OutputWriter(spark, output_dir)
        .table("context_scorecard", context_scorecard_table(features))
        .drop(*FEATURES)
    )


def explain_scorecard_ranks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rank: int = 1,
    other_rank: int = 2,
) -> DataFrame:
    """Return the inputs that raise and lower each lead's context score the most.

    Also writes each lead's points per input, and a report comparing the leads at ``rank`` and ``other_rank``.
    """
    writer = OutputWriter(spark, output_dir)
    points = writer.table(
        "scorecard_points",
        score_reviews.points_per_input(checkpointed_features(spark, data_dir)),
    )
    writer.report(
        "points_compared", score_reviews.points_compared(points, rank, other_rank)
    )
    return score_reviews.strongest_and_weakest_inputs(points)


def priority_changes(
    spark: SparkSession,
    previous_path: str,
    current_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the priority changes between two saved scorecards and report lead counts per bucket transition."""
    writer = OutputWriter(spark, output_dir)
    changes = score_reviews.priority_changes(
        read_table(spark, previous_path), read_table(spark, current_path)
    )
    saved_changes = writer.table("priority_changes", changes)
    writer.report(
        "bucket_moves",
        aggregate_by(
            saved_changes, "previous_bucket", "priority_bucket", lead_count="count(*)"
        ),
    )
    return saved_changes


def approx_context_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the context scorecard from approximate percentiles, avoiding a global sort."""
    return scorecards.estimated_context_scorecard(
        checkpointed_features(spark, data_dir)
    )


def feature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lead's percentile for every numeric feature of the context scorecard."""
    return build_percentile_table(
        checkpointed_features(spark, data_dir),
        CONTEXT_SCORECARD.numeric_features,
        [LEAD_ID],
    )


def score_crm_leads_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank leads by rule-based score and give the reasons, without using labels."""
    ranked = scorecards.rank_by_rules(
        fill_missing_features(checkpointed_features(spark, data_dir)),
        [LEAD_ID],
        only=CONTEXT_FEATURES,
    )
    return project(
        ranked, LEAD_ID, "rank", *CONTEXT_FEATURES, *PRIORITY_COLUMNS, *REASON_COLUMNS
    )


def score_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank opportunities instead of leads. Only source and owner features are available, so ties are very common."""
    key_columns = ["opportunity_id"]
    deals = checkpoint(
        sales.deals_with_context(
            *read_crm_tables(spark, data_dir, OPPORTUNITIES, USERS, ACCOUNTS)
        )
    )
    scored = project(
        scorecards.rule_scores(fill_missing_features(deals), key_columns),
        *deals.columns,
        "priority_score"
    )
    ranked = scorecards.with_priority(scored, key_columns)
    return project(
        ranked,
        *key_columns,
        "rank",
        "account_name",
        "lead_source",
        "owner_role",
        *PRIORITY_COLUMNS
    )


def owner_call_lists(
    spark: SparkSession, data_dir: str, size: int = views.DEFAULT_LIST_SIZE
) -> DataFrame:
    """Return the highest-priority unconverted leads for each owner."""
    return views.call_lists(
        context_priorities(
            checkpointed_features(spark, data_dir), "lead_owner_id", CONVERTED
        ),
        size,
    )


def team_priority_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up lead counts and priorities for each manager across their direct and indirect reports."""
    scorecard = context_priorities(
        checkpointed_features(spark, data_dir), "lead_owner_id", CONVERTED
    )
    return teams.team_priority_rollup(scorecard, read_raw(spark, data_dir, USERS))


def revenue_by_priority_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deals and revenue by priority bucket to evaluate the rule scorecard, which uses no outcome data."""
    scored = scorecards.rule_scores(
        fill_missing_features(checkpointed_features(spark, data_dir)), [LEAD_ID]
    )
    buckets = scorecards.with_priority(
        scored.select(LEAD_ID, "priority_score"), [LEAD_ID]
    )
    sales_per_lead = sales.opportunity_summary(
        *read_crm_tables(spark, data_dir, OPPORTUNITIES, ORDERS)
    )
    return sales.revenue_by_bucket(buckets, sales_per_lead)
