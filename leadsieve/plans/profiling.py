"""Data profiling reports for the raw tables, features and scorecards."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadsieve.columns import (
    CATEGORICAL_FEATURES,
    CONVERTED,
    FEATURE_BUCKETS,
    LEAD_ID,
    RECENCY_SCORES,
    TASK_RATIOS,
    VELOCITIES,
)
from leadsieve.errors import MissingInputError
from leadsieve.functions.expressions import literal, project
from leadsieve.functions.schema import (
    numeric_columns,
    existing_columns,
    add_missing_columns,
)
from leadsieve.operators import correlation, profiling, sketches
from leadsieve.operators.cleaning import clean_leads, union_all
from leadsieve.operators.evaluation import top_k_lift
from leadsieve.operators.master import with_owner
from leadsieve.plans.inputs import crm_features, checkpointed_features
from leadsieve.plans.scoring import (
    context_priorities,
    context_scorecard_table,
    equal_scorecard_table,
)
from leadsieve.runtime import checkpoint
from leadsieve.sources.crm import find_export, read_by_entity, read_crm_tables
from leadsieve.sources.outputs import OutputWriter
from leadsieve.sources.schemas import ENTITIES, LEADS, USERS, Entity
from leadsieve.sources.tables import read_table

log = logging.getLogger(__name__)

SEGMENT_COLUMNS = ("status", "lead_source", *FEATURE_BUCKETS, CONVERTED)
DERIVED_FEATURES = (
    *TASK_RATIOS,
    *VELOCITIES,
    *RECENCY_SCORES,
    "task_count_per_owner_day",
)
FINAL_SCORE_COLUMNS = ("priority_score", "priority_percentile")
LEAD_CATEGORIES = (*CATEGORICAL_FEATURES, "owner_department")
REPORTED_CATEGORIES = (
    *LEAD_CATEGORIES,
    "account_type",
    "account_industry",
    "priority_bucket",
)
NUMERIC_PROFILE_COLUMNS = (
    "mean",
    "std",
    "min_value",
    "q1",
    "median",
    "q3",
    "max_value",
    "label_correlation",
)


def profile_raw_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a preview of each raw table, and return its columns with their null statistics."""
    tables = _read_available_tables(spark, data_dir)
    OutputWriter(spark, output_dir).report(
        "raw_table_previews", _preview_tables(tables)
    )
    return _union_table_reports(tables, profiling.column_profile).drop("data_type")


def preview_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each raw table, ordered by id."""
    return _preview_tables(_read_available_tables(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's distinct count, to identify constants, keys and high-cardinality categoricals."""
    return _union_table_reports(
        _read_available_tables(spark, data_dir), profiling.column_cardinality
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and exact quartiles of every numeric feature."""
    return profiling.numeric_summary(crm_features(spark, data_dir))


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every numeric feature in one pass."""
    features = crm_features(spark, data_dir)
    return sketches.estimated_summary(features, numeric_columns(features))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlations of the numeric features and the conversion label."""
    features = crm_features(spark, data_dir)
    return correlation.correlation_matrix(features, numeric_columns(features))


def top_category_values(
    spark: SparkSession, data_dir: str, size: int = profiling.NUM_TOP_VALUES
) -> DataFrame:
    """List the most frequent values of each categorical lead column."""
    leads, users = read_crm_tables(spark, data_dir, LEADS, USERS)
    return profiling.top_values(
        with_owner(clean_leads(leads), users), LEAD_CATEGORIES, size
    )


def conversion_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance and the conversion rate per status, source and bucket."""
    return profiling.conversion_by_segment(
        crm_features(spark, data_dir), SEGMENT_COLUMNS, CONVERTED
    )


def value_histograms(
    spark: SparkSession, data_dir: str, bins: int = profiling.HISTOGRAM_BINS
) -> DataFrame:
    """Compute equal-width histograms of the derived features and the context scorecard's score and percentile."""
    scored = context_priorities(
        checkpointed_features(spark, data_dir), *DERIVED_FEATURES
    )
    columns = (*DERIVED_FEATURES, *FINAL_SCORE_COLUMNS)
    return profiling.histograms(checkpoint(scored.select(*columns)), columns, bins)


def profile_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all profiling reports for the feature table, and return its missing-value report."""
    writer = OutputWriter(spark, output_dir)
    features = writer.table("features", crm_features(spark, data_dir))
    # The owner's department is not a feature, but is reported with the other categorical columns.
    build_top_values = partial(top_category_values, spark, data_dir)
    return write_profile(features, writer, top_category_values=build_top_values)[
        "missing_values"
    ]


def profile_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all profiling reports for the context scorecard; return size, scores and conversion per bucket."""
    writer = OutputWriter(spark, output_dir)
    scorecard = writer.table(
        "context_scorecard",
        context_scorecard_table(checkpointed_features(spark, data_dir)),
    )
    return write_profile(scorecard, writer)["conversion_by_bucket"]


def profile_equal_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all profiling reports for the equal-weight scorecard; return size, scores and conversion per bucket."""
    writer = OutputWriter(spark, output_dir)
    scorecard = writer.table(
        "equal_scorecard", equal_scorecard_table(checkpointed_features(spark, data_dir))
    )
    return write_profile(scorecard, writer)["conversion_by_bucket"]


def profile_stored_table(
    spark: SparkSession, table_path: str, output_dir: str | None = None
) -> DataFrame:
    """Write all profiling reports for any stored lead table, and return one row per column.

    Each row has the column's data type and null statistics. Numeric columns also have summary statistics and their
    correlation with conversion.
    """
    reports = write_profile(
        read_table(spark, table_path), OutputWriter(spark, output_dir)
    )
    profile = reports["missing_values"]
    if "numeric_summary" in reports:
        label_correlations = reports["correlation_matrix"].filter(
            f"column_b = {literal(CONVERTED)}"
        )
        label_correlations = project(
            label_correlations, column_name="column_a", label_correlation="correlation"
        )
        numeric_stats = (
            reports["numeric_summary"]
            .drop("value_count")
            .join(label_correlations, "column_name", "left")
        )
        profile = profile.join(numeric_stats, "column_name", "left")
    return add_missing_columns(profile, NUMERIC_PROFILE_COLUMNS, "double")


def write_profile(
    table: DataFrame, writer: OutputWriter, **overrides: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Write every report supported by a stored lead table's schema, applying ``overrides``, and return them by name.

    The per-column reports are checkpointed, so reusing them does not rescan the table.
    """
    df = table.drop(LEAD_ID)
    profile = checkpoint(profiling.column_profile(df))
    report_builders = {
        "column_profile": lambda: profile,
        "missing_values": partial(profiling.missing_report, profile.drop("position")),
    }
    if numeric_cols := numeric_columns(df):
        report_builders["numeric_summary"] = lambda: checkpoint(
            profiling.numeric_summary(df)
        )
        report_builders["correlation_matrix"] = lambda: checkpoint(
            correlation.correlation_matrix(df, numeric_cols)
        )
    if categorical_cols := existing_columns(df, REPORTED_CATEGORIES):
        report_builders["top_category_values"] = partial(
            profiling.top_values, df, categorical_cols
        )
    if histogram_cols := existing_columns(df, FINAL_SCORE_COLUMNS) or existing_columns(
        df, DERIVED_FEATURES
    ):
        report_builders["value_histograms"] = partial(
            profiling.histograms, df, histogram_cols
        )
    if CONVERTED in df.columns:
        segment_cols = existing_columns(df, SEGMENT_COLUMNS)
        report_builders["conversion_by_segment"] = partial(
            profiling.conversion_by_segment, df, segment_cols, CONVERTED
        )
    if CONVERTED in df.columns and "priority_score" in df.columns:
        report_builders["conversion_by_bucket"] = partial(
            profiling.bucket_profile, df, CONVERTED
        )
        report_builders["top_k_lift"] = partial(
            top_k_lift, table, "priority_score", CONVERTED
        )
    return writer.reports(report_builders | overrides)


def _read_available_tables(
    spark: SparkSession, data_dir: str
) -> dict[Entity, DataFrame]:
    """Read the raw tables that exist in ``data_dir``, logging and skipping any that are missing."""
    available_entities = [
        entity for entity in ENTITIES if find_export(spark, data_dir, entity)
    ]
    if not available_entities:
        raise MissingInputError(f"Missing input: no CRM table in {data_dir}")
    for entity in ENTITIES:
        if entity not in available_entities:
            log.warning("Skipping %s, which is missing from %s", entity.table, data_dir)
    return read_by_entity(spark, data_dir, *available_entities)


def _union_table_reports(
    tables: Mapping[Entity, DataFrame], report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        report(df).selectExpr(f"{literal(entity.table)} AS table_name", "*")
        for entity, df in tables.items()
    )


def _preview_tables(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    return _union_table_reports(tables, lambda df: profiling.preview(df, df.columns))
