"""Test jobs on a small synthetic dataset, with expected results computed by hand rather than by SQL."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from leadsieve.errors import InputError
from leadsieve.operators import score_reviews, views
from leadsieve.plans import accounts, preparation, quality, scoring
from leadsieve.settings import WINDOW_GROUP_LIMIT_THRESHOLD
from leadsieve.sources.schemas import ENTITIES
from leadsieve.sources.tables import create_local_table
from tests.support import (
    make_raw_table,
    read_report,
    collect_sorted_rows,
    session_options,
)

DEMO = dict(
    id="e1", who_id="003a", what_id="001a", type="DEMO", created_date="2024-01-01"
)
DEMO |= dict(start_datetime="2024-01-01T10:00:00", end_datetime="2024-01-01T10:45:00")
END_BEFORE_START = dict(
    start_datetime="2024-01-01T10:00:00", end_datetime="2024-01-01T09:00:00"
)
RECORDS = {
    "crm_leads": [
        dict(id="00Qa", status=" Open", is_converted="YES"),
        dict(id="00Qb", status=" Open", is_converted="0", converted_account_id="001a"),
        dict(id="00Qc", status="o-pen", is_converted="Y", owner_id="005x"),
        dict(id="00Qd", status="??"),
    ],
    "crm_tasks": [
        *[dict(id="t1", who_id="00Qa", what_id="003a", created_date="2024-01-05")] * 2,
        dict(
            id="t2",
            who_id="003a",
            created_date="2024-02-30",
            status="COMPLETED ",
            is_closed="no",
        ),
        dict(
            id="t3",
            who_id="003a",
            what_id="006a",
            created_date="2024-03-01",
            is_closed="true",
        ),
    ],
    "crm_events": [
        DEMO,
        DEMO,
        dict(id="e2", who_id="zzz", what_id="001a", type=" qbr", **END_BEFORE_START),
    ],
    "crm_accounts": [
        dict(id=f"001{name}", employee_count=size)
        for name, size in zip("aabcdee", [1, 1, 2, 3, 4, 8, 8], strict=True)
    ],
    "crm_contacts": [dict(id="003a", account_id="001b")] * 2,
    "crm_opportunities": [
        dict(
            id="006a",
            lead_source_id="00Qa",
            stage_name=" closed WON",
            amount=100,
            probability=90,
        ),
        dict(
            id="006b",
            lead_source_id="00Qa",
            stage_name="Proposal",
            amount=-30,
            probability=99,
        ),
        dict(id="006c", lead_source_id="gone", stage_name="Proposal", probability=0),
    ],
    "crm_orders": [
        dict(
            id="o1",
            opportunity_id="006a",
            total_amount=10,
            effective_date="2024-01-01",
            created_date="2024-01-02",
        ),
        dict(id="o2", opportunity_id="006a", total_amount=20, status="Draft"),
        dict(id="o3", opportunity_id="006b", total_amount=30, status="CANCELLED "),
    ],
}


@pytest.fixture(scope="module")
def crm(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for entity in ENTITIES:
        raw_df = make_raw_table(spark, entity, *RECORDS.get(entity.table, []))
        pq.write_table(raw_df.toArrow(), data_dir / f"{entity.table}.parquet")
    return str(data_dir)


def test_activity_summary_counts_distinct_records_and_valid_dates(spark, crm):
    assert collect_sorted_rows(preparation.activity_summary(spark, crm)) == [
        ("003a", "contact", 2, 1, 45, 2, date(2024, 1, 1), date(2024, 3, 1)),
        ("00Qa", "lead", 1, 0, 0, 1, date(2024, 1, 5), date(2024, 1, 5)),
        ("zzz", "other", 0, 1, 0, 0, None, None),
    ]


def test_opportunity_with_multiple_orders_is_counted_once(spark, crm):
    assert collect_sorted_rows(preparation.opportunity_summary(spark, crm)) == [
        ("00Qa", 2, 70, 1, 100, 2, 30),
        ("gone", 1, 0, 0, 0, 0, 0),
    ]


def test_events_count_once_per_row_on_direct_and_contact_join_paths(spark, crm):
    assert collect_sorted_rows(accounts.account_event_features(spark, crm)) == [
        ("001a", 3, 2, 0, 0, 0, 0, 0, 0, 0, date(2024, 1, 1), None),
        ("001b", 0, 0, 0, 0, 0, 2, 2, 0, 0, None, date(2024, 1, 1)),
        *((f"001{name}", *[0] * 9, None, None) for name in "cde"),
    ]


def test_foreign_key_is_orphaned_only_if_missing_from_all_parent_tables(spark, crm):
    assert collect_sorted_rows(quality.orphan_keys(spark, crm)) == [
        ("crm_events", "who_id", "zzz", 1),
        ("crm_leads", "owner_id", "005x", 1),
        ("crm_opportunities", "lead_source_id", "gone", 1),
        ("crm_tasks", "what_id", "003a", 2),
    ]


def test_duplicate_rows_do_not_affect_outlier_bounds(spark, crm):
    assert collect_sorted_rows(quality.numeric_outliers(spark, crm)) == [
        ("crm_accounts", "employee_count", "001e", 8, -1.0, 7.0)
    ]


def test_consistency_checks_ignore_invalid_values(spark, crm):
    assert collect_sorted_rows(quality.inconsistent_records(spark, crm)) == [
        ("crm_events", "e2", "ends_before_start"),
        ("crm_leads", "00Qa", "conversion_link"),
        ("crm_leads", "00Qb", "conversion_link"),
        ("crm_opportunities", "006a", "stage_probability"),
        ("crm_opportunities", "006c", "stage_probability"),
        ("crm_orders", "o1", "effective_before_created"),
        ("crm_tasks", "t2", "closed_status"),
    ]


def test_category_labels_are_normalized_to_most_frequent_spelling(spark, crm):
    assert collect_sorted_rows(quality.normalize_category_labels(spark, crm)) == [
        ("crm_leads", "status", " Open", "Open", 2),
        ("crm_leads", "status", "??", None, 1),
        ("crm_leads", "status", "o-pen", "Open", 1),
        ("crm_tasks", "status", "COMPLETED ", "COMPLETED", 1),
    ]


@pytest.mark.parametrize("early_limit", ["1", "1000"])
def test_call_lists_skip_converted_and_unowned_leads(spark, early_limit):
    rows = [
        ("a", "u", 9.0, 1),
        ("c", "u", 5.0, None),
        ("b", "u", 5.0, 0),
        ("d", "u", 1.0, 0),
        ("e", None, 7.0, 0),
    ]
    scorecard_df = create_local_table(
        spark,
        rows,
        "lead_id string, lead_owner_id string, priority_score double, converted int",
    )
    scorecard_df = scorecard_df.selectExpr(
        "*", "converted lead_is_converted", "1 priority_bucket", "1 recommended_action"
    )
    with session_options(spark, {WINDOW_GROUP_LIMIT_THRESHOLD.key: early_limit}):
        assert collect_sorted_rows(
            views.call_lists(scorecard_df, size=2), "position", "lead_id"
        ) == [(1, "b"), (2, "c")]


def test_priority_changes_compare_buckets_and_exclude_removed_leads(spark):
    def make_scorecard(*rows):
        scores_df = create_local_table(
            spark, rows, "lead_id string, priority_score double, priority_bucket string"
        )
        return scores_df.selectExpr(
            "*", "'u' AS lead_owner_id", "'call' AS recommended_action"
        )

    previous_df = make_scorecard(
        ("a", 10.0, "Cold"),
        ("b", 60.0, "Hot"),
        ("c", 60.0, "Hot"),
        ("left", 70.0, "Hot"),
    )
    current_df = make_scorecard(
        ("a", 9.0, "Cool"), ("b", 61.0, "Warm"), ("c", 80.0, "Hot"), ("d", 1.0, "Cold")
    )
    changes_df = score_reviews.priority_changes(previous_df, current_df)
    assert collect_sorted_rows(
        changes_df, "lead_id", "previous_rank", "rank", "movement"
    ) == [
        ("a", 4, 3, "up"),
        ("b", 2, 2, "down"),
        ("c", 3, 1, "same"),
        ("d", None, 4, "new"),
    ]


def test_points_sum_to_score_and_point_differences_sum_to_score_gap(
    spark, small_dir, tmp_path
):
    first, second = (
        scoring.explain_scorecard_ranks(spark, small_dir, str(tmp_path))
        .orderBy("rank")
        .take(2)
    )
    points_df = spark.read.parquet(str(tmp_path / "scorecard_points"))
    points_pdf = points_df.toPandas().set_index("priority_score").filter(like="_points")
    assert points_pdf.shape == (500, 16) and list(
        points_pdf.sum(axis=1)
    ) == pytest.approx(list(points_pdf.index))
    differences = [
        float(row["difference"]) for row in read_report(tmp_path / "points_compared")
    ]
    assert sum(differences) == pytest.approx(
        first.priority_score - second.priority_score, abs=1e-8
    )
    with pytest.raises(InputError, match="rank 501"):
        score_reviews.points_compared(points_df, 1, 501)
