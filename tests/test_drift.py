import pytest

from leadsieve.errors import MissingInputError
from leadsieve.models.preprocessing import FeatureSet
from leadsieve.operators.drift import DriftBaseline
from leadsieve.plans.monitoring import check_list_for_drift
from leadsieve.sources.tables import create_local_table
from tests.support import assert_same_rows, read_report, collect_sorted_rows

FEATURES = FeatureSet(["task_count", "lead_age_days"], ["status"])
SCHEMA = "task_count int, lead_age_days int, status string"

# After null imputation, the task counts are 1, 3, 3 and 5, and three rows have status Open.
TRAINING_ROWS = [(1, 7, "Open"), (3, 7, "Open"), (None, 7, None), (5, 7, "Working")]


@pytest.fixture(scope="module")
def baseline(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("baseline"))
    for rows in (TRAINING_ROWS[:1], TRAINING_ROWS):
        DriftBaseline.fit(create_local_table(spark, rows, SCHEMA), FEATURES).save(path)
    return path


def test_list_with_aliased_headers_is_compared_to_saved_baseline(
    spark, either_size, baseline, tmp_path
):
    (tmp_path / "list.csv").write_text(
        "Tasks,Age Days,Stage\n5,7,Open\n4,7,open\n9,7,Working\n,7,\n7,7,Working\n"
    )
    report_df = check_list_for_drift(
        spark, baseline, str(tmp_path / "list.csv"), str(tmp_path)
    )
    expected = [
        ("lead_age_days", "number", 5, 4, 0.0, 0, 0.0),
        ("status", "category", 5, 4, (0.55 + 0.15 + 0.2 + 0.2) / 2, 2, None),
        ("task_count", "number", 5, 4, 0.75 - 0.2, 3, (5 - 3) / 2**0.5),
    ]
    assert_same_rows(report_df.collect(), expected)
    assert len(read_report(tmp_path / "feature_drift")) == 3


def test_empty_list_or_baseline_returns_counts_and_null_metrics(spark, baseline):
    empty_df = create_local_table(spark, [], SCHEMA)
    non_empty_df = create_local_table(spark, TRAINING_ROWS[:2], SCHEMA)
    columns = (
        "list_count",
        "baseline_count",
        "distance",
        "outside_count",
        "mean_shift",
    )
    assert (
        collect_sorted_rows(
            DriftBaseline.load(spark, baseline).compare(empty_df), *columns
        )
        == [(0, 4, None, None, None)] * 3
    )
    assert (
        collect_sorted_rows(
            DriftBaseline.fit(empty_df, FEATURES).compare(non_empty_df), *columns
        )
        == [(2, 0, None, None, None)] * 3
    )


def test_missing_baseline_or_list_raises(spark, baseline, small_dir):
    for paths in (
        (small_dir, f"{small_dir}/prospect_rows.parquet"),
        (baseline, f"{small_dir}/nothing"),
    ):
        with pytest.raises(MissingInputError):
            check_list_for_drift(spark, *paths)
