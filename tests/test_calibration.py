import pytest

from leadsieve.errors import InputError, MissingInputError, UnusableModelError
from leadsieve.models.calibration import Calibration
from leadsieve.plans import validation
from leadsieve.sources.tables import create_local_table
from tests.support import read_report, collect_sorted_rows


def test_isotonic_fit_pools_decreasing_rates_by_lead_count_and_interpolates(spark):
    labels_by_score = {
        10.0: [0],
        20.0: [1],
        30.0: [0, 0, 0],
        40.0: [1, 1, 0, 1],
        50.0: [1, 1, 1, 0],
    }
    rows = [
        (score, label) for score, labels in labels_by_score.items() for label in labels
    ]
    train_df = create_local_table(
        spark, [*rows, (None, 1), (60.0, None)], "priority_score double, label int"
    )
    calibration = Calibration.fit(train_df.repartition(3))
    scored_df = create_local_table(
        spark, zip([0.0, 12.0, 25.0, 30.0, 39.0, 45.0, 99.0]), "priority_score double"
    )
    probabilities = [
        probability
        for _, probability in collect_sorted_rows(calibration.apply(scored_df))
    ]
    assert probabilities == pytest.approx([0, 0.05, 0.25, 0.25, 0.7, 0.75, 0.75])
    assert list(map(calibration.lowest_score_reaching, [0, 0.25, 0.5, 0.8])) == [
        10,
        20,
        40,
        None,
    ]
    with pytest.raises(InputError):
        calibration.lowest_score_reaching(50)
    with pytest.raises(UnusableModelError):
        Calibration.fit(train_df.limit(0))


def test_job_saves_applied_calibration_and_reports_on_test_split(
    spark, small_dir, tmp_path
):
    calibrated_df = validation.calibrate_scorecard(spark, small_dir, str(tmp_path))
    leads = calibrated_df.toPandas()
    train = leads[leads["split"] == "train"]
    test_by_bucket = leads[leads["split"] == "test"].groupby("priority_bucket")
    assert train["conversion_probability"].sum() == pytest.approx(train["label"].sum())
    (threshold,) = read_report(tmp_path / "action_threshold")
    assert (
        float(threshold["lowest_score"])
        == train["priority_score"][train["conversion_probability"] >= 0.5].min()
    )
    report = {
        row["priority_bucket"]: row
        for row in read_report(tmp_path / "expected_conversions")
    }
    for metric, column in {
        "expected_conversions": "conversion_probability",
        "actual_conversions": "label",
    }.items():
        assert {
            bucket: float(row[metric]) for bucket, row in report.items()
        } == pytest.approx(dict(test_by_bucket[column].sum()))

    calibrated_df.drop("conversion_probability").write.parquet(str(tmp_path / "scores"))
    reapplied_df = validation.apply_calibration(
        spark, str(tmp_path / "scores"), str(tmp_path / "calibration")
    )
    assert collect_sorted_rows(reapplied_df) == collect_sorted_rows(calibrated_df)
    with pytest.raises(MissingInputError):
        Calibration.load(spark, str(tmp_path / "scores"))
