"""Tests for physical plan properties that only matter at scale and that other tests would not catch."""

import re

import pytest

from leadsieve.columns import (
    CONVERTED,
    FEATURES,
    LEAD_ID,
    RECENCY_SCORES,
    SCORECARD_COLUMNS,
    TASK_RATIOS,
    VELOCITIES,
)
from leadsieve.operators import scorecards
from leadsieve.operators.activity import summarize_activity
from leadsieve.operators.features import FEATURE_INPUTS, feature_table
from leadsieve.plans import accounts, preparation, scoring, uploads, validation
from leadsieve.plans.inputs import crm_features
from leadsieve.settings import SINGLE_SORT_ROWS
from leadsieve.sources.schemas import EVENTS, TASKS
from leadsieve.sources.tables import create_local_table
from tests.support import (
    LARGE_DATA_CONF,
    get_executed_plan,
    make_raw_table,
    collect_sorted_rows,
    session_options,
)


@pytest.mark.parametrize(
    "job",
    [
        scoring.score_opportunities,
        validation.stratified_split,
        accounts.match_leads_to_accounts,
        uploads.upload_auto_join,
    ],
    ids=lambda job: job.__name__,
)
def test_large_table_plans_avoid_broadcast_cross_join_single_partition_and_python_udfs(
    spark, small_dir, job
):
    with session_options(spark, LARGE_DATA_CONF):
        plan = get_executed_plan(job(spark, small_dir))
    assert not re.findall("Broadcast|Cartesian|SinglePartition|EvalPython", plan)


def test_task_rollup_pushes_down_filter_and_aggregates_before_single_shuffle(
    spark, small_dir
):
    plan = get_executed_plan(preparation.task_rollup(spark, small_dir))
    assert "PushedFilters: [IsNotNull(who_id)]" in plan
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_count"
    )


def test_feature_scans_prune_free_text_and_pii_columns(spark, small_dir):
    with session_options(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        read_schemas = " ".join(
            re.findall(
                "ReadSchema: (.*)", get_executed_plan(crm_features(spark, small_dir))
            )
        )
    assert "who_id" in read_schemas and not re.findall(
        "subject|name|email|phone|company", read_schemas
    )


def test_distinct_task_and_day_counts_avoid_expand(spark):
    task_rows = [
        ("t", "a", "2024-01-01"),
        ("t", "a", "2024-01-02"),
        ("t", "b", "soon"),
        ("u", "a", "2024-01-01"),
    ] * 2
    tasks_df = make_raw_table(
        spark,
        TASKS,
        *(dict(zip(("id", "who_id", "created_date"), row)) for row in task_rows)
    )
    summary_df = summarize_activity(
        tasks_df, make_raw_table(spark, EVENTS, {"id": "e", "who_id": "c"})
    )
    assert "Expand" not in get_executed_plan(summary_df)
    assert collect_sorted_rows(summary_df, "who_id", "task_count", "active_days") == [
        ("a", 2, 2),
        ("b", 1, 0),
        ("c", 0, 0),
    ]


@pytest.mark.parametrize("signed", [False, True], ids=["gaps from zero", "signed gaps"])
def test_scorecard_table_includes_derived_features_without_shuffling_them(
    spark, signed
):
    lead_rows = [
        *[("twice", "Open", "Web", "u", "AE", 7, 3, 4, 2, 10, 300, -5, 6, 1)] * 2,
        ("no tasks", "Open", None, "u", "AE", 0, 0, 0, 0, 0, -1, None, None, 0),
        ("odd days", None, "Web", None, None, 3, 1, 2, 3, -1, None, 2, -1, None),
        (None,) * 14,
    ]
    column_types = [*["string"] * 5, *["bigint"] * 8, "int"]
    master_df = create_local_table(
        spark,
        lead_rows,
        ", ".join(map(" ".join, zip(FEATURE_INPUTS, column_types, strict=True))),
    )
    features_df = feature_table(master_df, signed_task_gaps=signed)
    expected_df = scorecards.with_priority(
        scorecards.compute_context_scores(features_df), [LEAD_ID]
    )
    expected_df = expected_df.select(LEAD_ID, *FEATURES, *SCORECARD_COLUMNS, CONVERTED)
    with session_options(
        spark, {SINGLE_SORT_ROWS.key: "0", "spark.sql.debug.maxToStringFields": "1000"}
    ):
        actual_df = scoring.context_scorecard_table(features_df)
        shuffle_subplan = get_executed_plan(actual_df).partition(
            "Exchange hashpartitioning"
        )[2]
    assert actual_df.dtypes == expected_df.dtypes and collect_sorted_rows(
        actual_df
    ) == collect_sorted_rows(expected_df)
    assert "task_count" in shuffle_subplan
    assert not re.findall(
        "|".join((*TASK_RATIOS, *VELOCITIES, *RECENCY_SCORES, "per_owner_day")),
        shuffle_subplan,
    )
