import json
import shutil

import pytest

from leadsieve.errors import MissingInputError
from leadsieve.plans import preparation, profiling, scoring
from leadsieve.plans.sql import load_query
from tests.support import read_report, run_sql

REQUIRED_REPORTS = {
    "column_profile",
    "missing_values",
    "numeric_summary",
    "correlation_matrix",
    "conversion_by_segment",
    "top_category_values",
}


def test_missing_raw_tables_are_logged_and_skipped(spark, small_dir, tmp_path, caplog):
    with pytest.raises(MissingInputError):
        profiling.profile_raw_tables(spark, str(tmp_path))
    shutil.copyfile(f"{small_dir}/crm_users.parquet", tmp_path / "crm_users.parquet")
    profile_df = profiling.profile_raw_tables(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert {row.table_name for row in profile_df.collect()} == {"crm_users"}
    assert "Skipping crm_leads" in caplog.text
    smallest_ids = run_sql("SELECT id FROM crm_users ORDER BY id LIMIT 5", small_dir)[
        "id"
    ].to_pylist()
    assert [
        json.loads(row["record"])["id"]
        for row in read_report(tmp_path / "out/raw_table_previews")
    ] == smallest_ids


def test_model_ready_profile_writes_only_applicable_reports(spark, small_dir, tmp_path):
    preparation.build_model_ready_tables(
        spark, small_dir, str(tmp_path), keep_owner_is_active=True
    )
    profile_df = profiling.profile_stored_table(
        spark, str(tmp_path / "model_ready_no_owner"), str(tmp_path / "out")
    )
    columns = {row.column_name for row in profile_df.collect()}
    assert "owner_is_active" in columns and "lead_owner_id" not in columns
    assert {
        path.name for path in (tmp_path / "out").iterdir() if read_report(path)
    } == REQUIRED_REPORTS


def test_equal_scorecard_profile_adds_bucket_histogram_and_lift_reports(
    spark, small_dir, tmp_path
):
    scoring.build_equal_scorecard(spark, small_dir, str(tmp_path))
    profiling.profile_stored_table(
        spark, str(tmp_path / "equal_scorecard"), str(tmp_path / "out")
    )
    written_reports = {
        path.name for path in (tmp_path / "out").iterdir() if read_report(path)
    }
    assert written_reports == REQUIRED_REPORTS | {
        "conversion_by_bucket",
        "value_histograms",
        "top_k_lift",
    }
    assert (
        sum(
            int(row["lead_count"])
            for row in read_report(tmp_path / "out/value_histograms")
        )
        == 500
    )


def test_profiles_table_without_label_or_numeric_columns(spark, tmp_path):
    df = spark.range(2).selectExpr(
        "string(id) AS lead_id", "IF(id = 0, '', NULL) AS note"
    )
    df.write.parquet(f"{tmp_path}/table")
    profile_df = profiling.profile_stored_table(spark, f"{tmp_path}/table")
    assert profile_df.collect() == [("note", "string", 2, 1, 50.0, 1, *[None] * 8)]


def test_previews_show_smallest_ids_per_table(spark, small_dir):
    ids_by_table = (
        profiling.preview_raw_tables(spark, small_dir)
        .toPandas()
        .groupby("table_name")["id"]
    )
    assert len(ids_by_table) == 9
    for table, ids in ids_by_table:
        assert (
            list(ids)
            == run_sql(f"SELECT id FROM {table} ORDER BY id LIMIT 5", small_dir)[
                "id"
            ].to_pylist()
        )


def test_approx_distinct_counts_are_within_five_percent(spark, medium_dir):
    for table, stats_pdf in (
        profiling.approx_column_cardinality(spark, medium_dir)
        .toPandas()
        .groupby("table_name")
    ):
        table_pdf = run_sql(f"FROM {table}", medium_dir).to_pandas()
        assert (
            dict(zip(stats_pdf["column_name"], stats_pdf["filled_count"]))
            == table_pdf.count().to_dict()
        )
        estimates = dict(zip(stats_pdf["column_name"], stats_pdf["distinct_estimate"]))
        assert estimates == pytest.approx(
            table_pdf.nunique().to_dict(), rel=0.05, abs=1
        )


def test_approx_quartiles_are_within_rank_error_bound(spark, medium_dir):
    features_pdf = (
        run_sql(load_query("feature_table"), medium_dir)
        .to_pandas()
        .select_dtypes("number")
    )
    summary_rows = profiling.approx_numeric_summary(spark, medium_dir).collect()
    assert {row.column_name for row in summary_rows} == set(features_pdf)
    for row in summary_rows:
        values = sorted(features_pdf[row.column_name].dropna())
        count = len(values)
        assert (row.value_count, row.min_value, row.max_value) == (
            count,
            values[0],
            values[-1],
        )
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert estimate in [
                value
                for rank, value in enumerate(values, 1)
                if abs(rank - quantile * count) <= count / 1e3 + 1
            ]
