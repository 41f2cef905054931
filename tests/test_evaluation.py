import pytest

from leadsieve.functions.expressions import project
from leadsieve.operators import evaluation
from leadsieve.sources.tables import create_local_table
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def scores(spark):
    rows = [
        ("m", "a", 0.9, 1),
        ("m", "b", 0.8, 1),
        ("m", "c", 0.8, 0),
        ("m", "d", 0.1, 0),
    ]
    return create_local_table(
        spark, rows, "method string, lead_id string, score double, label int"
    )


def test_metrics_give_ties_half_credit(either_size, scores):
    top_k_metrics = (1, 2, 0.5)
    assert_same_rows(
        collect_sorted_rows(evaluation.score_metrics(scores, 0.8)),
        [("m", 4, 0.75, 2 / 3, 1, 0.8, 0.875, *top_k_metrics, *top_k_metrics)],
    )


def test_lift_and_auc_are_null_without_positives(scores):
    row = evaluation.score_metrics(scores.filter("label = 0"), {"m": 2.0}).first()
    assert (row.accuracy, row.precision, row.f1) == (1, 0, 0)
    assert (row.roc_auc, row.top_10_lift, row.top_10_capture) == (None, None, None)


def test_classification_report(scores):
    assert_same_rows(
        collect_sorted_rows(
            evaluation.classification_report(scores.filter("lead_id != 'a'"))
        ),
        [
            ("0", 2, 1, 1, 1, 0.5, 2 / 3),
            ("1", 1, 0, 1, 0.5, 1, 2 / 3),
            ("macro avg", 3, None, None, 0.75, 0.75, 2 / 3),
            ("weighted avg", 3, None, None, 2.5 / 3, 2 / 3, 2 / 3),
        ],
    )


def test_threshold_curve_groups_tied_scores(either_size, scores):
    expected = [
        (0.9, 1, 1, 1, 0.5, 0),
        (0.8, 3, 2, 2 / 3, 1, 0.5),
        (0.1, 4, 2, 0.5, 1, 1),
    ]
    assert_same_rows(
        collect_sorted_rows(evaluation.compute_threshold_curve(scores)), expected
    )


def test_segments_require_twenty_leads_and_non_null_value(spark):
    status_expr = "CASE WHEN id < 20 THEN 'large' WHEN id < 39 THEN 'small' END"
    leads = project(
        spark.range(70), lead_id="id", status=status_expr, label="int(id = 0)"
    )
    stability_df = evaluation.segment_stability(
        evaluation.unpivot_scores(leads, {"m": "0D"}, "status"), ["status"]
    )
    assert_same_rows(
        collect_sorted_rows(stability_df),
        [("status", "large", "m", 20, 0.05, 0.5, 10, 0.25, 5)],
    )


def test_unlabelled_leads_are_ranked_but_excluded_from_means(spark):
    leads = create_local_table(
        spark,
        [("a", 3, None), ("b", 2, 1), ("c", 1, 0)],
        "lead_id string, score int, won int",
    )
    lift_df = evaluation.top_k_lift(leads, "score", "won", lengths=[2, 4])
    assert collect_sorted_rows(lift_df) == [
        ("10%", 1, None, None),
        ("2", 2, 1, 2),
        ("20%", 1, None, None),
    ]


def test_leaderboard_sorts_nulls_last_and_breaks_ties_by_name(spark):
    metrics_df = create_local_table(
        spark, [("a", None), ("c", 0.7), ("b", 0.7)], "model string, roc_auc double"
    )
    leaderboard_df = evaluation.build_leaderboard(metrics_df, ["roc_auc"], "model")
    assert collect_sorted_rows(leaderboard_df, "place", "model") == [
        (1, "b"),
        (2, "c"),
        (3, "a"),
    ]
