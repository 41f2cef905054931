"""Jobs that measure a lead list's feature drift from the training set, to check whether a saved model still applies."""

from pyspark.sql import DataFrame, SparkSession

from leadsieve.columns import FEATURES, TASK_DATES
from leadsieve.functions.expressions import project
from leadsieve.functions.schema import existing_columns
from leadsieve.operators.drift import DriftBaseline
from leadsieve.operators.features import complete_features
from leadsieve.operators.splitting import IS_TRAIN
from leadsieve.plans.inputs import split_features
from leadsieve.plans.lead_lists import PROSPECT_ROWS_FILE, read_lead_list
from leadsieve.runtime import checkpoint
from leadsieve.sources import files
from leadsieve.sources.outputs import OutputWriter
from leadsieve.sources.tables import create_local_table


def store_drift_baseline(
    spark: SparkSession, data_dir: str, baseline_path: str
) -> DataFrame:
    """Fit and save a drift baseline on the training set, and return each numeric feature's center and spread."""
    baseline = DriftBaseline.fit(split_features(spark, data_dir).filter(IS_TRAIN))
    baseline.save(baseline_path)
    feature_stats = zip(
        baseline.features.numbers, baseline.centers, baseline.spreads, strict=True
    )
    return create_local_table(
        spark, feature_stats, "feature string, center double, spread double"
    )


def check_list_for_drift(
    spark: SparkSession,
    baseline_path: str,
    list_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Report per-feature drift between any lead table and a saved baseline, without reading CRM tables or labels."""
    baseline = DriftBaseline.load(spark, baseline_path)
    rows = read_lead_list(spark, list_path)
    features = complete_features(
        project(rows, *existing_columns(rows, (*FEATURES, *TASK_DATES)))
    )
    return OutputWriter(spark, output_dir).report(
        "feature_drift", checkpoint(baseline.compare(features).repartition(1))
    )


def monitor_feature_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a drift baseline from the CRM tables in ``data_dir``, and check its ``prospect_rows`` table for drift."""
    writer = OutputWriter(spark, output_dir)
    list_path = files.require_exists(spark, f"{data_dir}/{PROSPECT_ROWS_FILE}")
    store_drift_baseline(spark, data_dir, writer.path("drift_baseline"))
    return check_list_for_drift(
        spark, writer.path("drift_baseline"), list_path, writer.folder
    )
