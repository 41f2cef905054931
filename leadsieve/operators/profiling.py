"""Data profiling reports for any table. Each processes all columns together instead of scanning once per column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from leadsieve.functions.expressions import (
    function_call,
    with_columns,
    literal,
    project,
    quoted,
    named_struct,
    aggregate_by,
)
from leadsieve.functions.schema import numeric_columns
from leadsieve.operators.distributions import Distribution
from leadsieve.operators.long_form import (
    create_slot_table,
    slot_to_name,
    unpivot_numbers,
    unpivot_strings,
)
from leadsieve.operators.ordering import top_n_per_group
from leadsieve.runtime import checkpoint, checkpoint_measured

NUM_TOP_VALUES = 20
HISTOGRAM_BINS = 30
PREVIEW_ROWS = 5

# Prevents floating-point error from pushing a value on a bin's lower edge into the previous bin.
EDGE_TOLERANCE = 1e-9

# Log2 of the number of HyperLogLog registers used for distinct counts, giving a standard error of 0.8%.
SKETCH_PRECISION = 14


def column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's position, data type, row count, null count and null percentage."""
    column_stats = (
        named_struct(
            column_name=literal(name),
            position=str(position),
            data_type=literal(data_type),
            row_count="count(*)",
            missing_count=f"count(*) - count({quoted(name)})",
        )
        for position, (name, data_type) in enumerate(rows.dtypes, start=1)
    )
    profile = aggregate_by(
        rows, profile=function_call("array", column_stats)
    ).selectExpr("inline(profile)")
    return with_columns(
        profile, missing_pct="try_divide(100D * missing_count, row_count)"
    )


def missing_report(profile: DataFrame) -> DataFrame:
    """Add ``missing_rank`` to a column profile, ranking columns by descending null count."""
    return with_columns(
        profile,
        missing_rank="row_number() OVER (ORDER BY missing_count DESC, column_name)",
    )


def preview(
    rows: DataFrame, order_by: Sequence[str], size: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``size`` rows in sort order, each serialized as JSON in the ``record`` column."""
    return (
        rows.orderBy(*order_by)
        .limit(size)
        .selectExpr(*order_by[:1], "to_json(struct(*)) AS record")
    )


def column_cardinality(rows: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""
    # Hash the values first, because the HLL sketch ignores empty strings and supports only a few data types.
    hash_exprs = {
        name: f"IF({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
        for name in rows.columns
    }
    column_stats = (
        named_struct(
            column_name=literal(name),
            filled_count=f"count({quoted(name)})",
            distinct_estimate=f"hll_sketch_estimate(hll_sketch_agg({quoted(name)}, {SKETCH_PRECISION}))",
        )
        for name in rows.columns
    )
    return aggregate_by(
        project(rows, **hash_exprs), counts=function_call("array", column_stats)
    ).selectExpr("inline(counts)")


def numeric_summary(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column."""
    return project(
        Distribution.of(rows, columns or numeric_columns(rows)).describe(),
        "column_name",
        "value_count",
        mean="median + deviation / value_count",
        std="sqrt(try_divide(squared_deviation - deviation * deviation / value_count, value_count - 1))",
        **{name: name for name in ("min_value", "q1", "median", "q3", "max_value")},
    )


def top_values(
    rows: DataFrame, columns: Sequence[str], size: int = NUM_TOP_VALUES
) -> DataFrame:
    """Return the most frequent values of each column, counting null as a separate value."""
    counts = aggregate_by(
        unpivot_strings(rows, columns), "slot", "value", lead_count="count(*)"
    )
    top_counts = top_n_per_group(
        counts, ["slot"], "lead_count DESC, value NULLS LAST", size, "place"
    )
    return project(
        top_counts,
        column_name=slot_to_name(columns),
        place="place",
        value="value",
        lead_count="lead_count",
    )


def conversion_by_segment(
    rows: DataFrame, segments: Sequence[str], label: str
) -> DataFrame:
    """Return the lead count, share and conversion rate per segment value. Segment by the label for class balance."""
    segment_stats = aggregate_by(
        unpivot_strings(rows, segments, label),
        "slot",
        "value",
        lead_count="count(*)",
        conversion_rate=f"avg({label})",
    )
    segment_stats, metrics = checkpoint_measured(
        segment_stats, leads="sum(IF(slot = 0, lead_count, 0))"
    )
    return project(
        segment_stats,
        segment=slot_to_name(segments),
        segment_value="value",
        lead_count="lead_count",
        share=f"lead_count / {literal(metrics['leads'])}",
        conversion_rate="conversion_rate",
    )


def bucket_profile(scorecard: DataFrame, label: str) -> DataFrame:
    """Return the lead count, share, score statistics and conversion rate per priority bucket."""
    return aggregate_by(
        scorecard,
        "priority_bucket",
        "recommended_action",
        lead_count="count(*)",
        share="count(*) / sum(count(*)) OVER ()",
        min_score="min(priority_score)",
        mean_score="avg(priority_score)",
        max_score="max(priority_score)",
        conversion_rate=f"avg({label})",
    )


def histograms(
    rows: DataFrame, columns: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram from each column's minimum to its maximum, including empty bins.

    Bins include their lower edge, and the last bin also includes the maximum. A constant column uses a range
    of width 1 centered on its value. ``rows`` is scanned twice and should be materialized.
    """
    values = unpivot_numbers(rows, columns)
    ranges = project(
        aggregate_by(values, "slot", low="min(value)", high="max(value)"),
        "slot",
        range_start="IF(low = high, low - 0.5D, low)",
        width=f"IF(low = high, 1D, high - low) / {bins}",
    )
    ranges = checkpoint(
        create_slot_table(rows.sparkSession, columns).join(ranges, "slot", "left")
    )
    # Safe to broadcast: the ranges table has only one row per column.
    binned = with_columns(
        values.join(broadcast(ranges), "slot"),
        bin=f"int(least(floor((value - range_start) / width + {literal(EDGE_TOLERANCE)}), {bins - 1}))",
    )
    counts = aggregate_by(binned, "slot", "bin", lead_count="count(*)")
    all_bins = with_columns(ranges, bin=f"explode(sequence(0, {bins - 1}))").join(
        counts, ["slot", "bin"], "left"
    )
    return project(
        all_bins,
        "column_name",
        "bin",
        "range_start",
        "width",
        lead_count="coalesce(lead_count, 0)",
    )
