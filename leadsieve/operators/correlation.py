"""Pearson correlation for every pair of columns, using the rows where both are non-null.

MLlib's correlation does not support pairwise null deletion, and ``corr`` fails on a constant column and would need
one aggregate per pair. Instead, each partition is reduced to co-moments with a few matrix products, and Spark
merges the partial results.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leadsieve.functions.expressions import (
    with_columns,
    literal_list,
    project,
    quoted,
    aggregate_by,
)

# One row per partition and ordered column pair. Statistics cover only rows where both columns are non-null.
MOMENTS_SCHEMA = (
    "a int, b int, n double, mean_a double, mean_b double, square_a double, square_b double, product double, "
    "low_a double, low_b double, high_a double, high_b double"
)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ordered column pair. The correlation is null if either is constant over the pair's rows."""
    numeric_df = project(
        df,
        **{
            name: f"coalesce(double({quoted(name)}), double('nan'))" for name in columns
        },
    )
    moments = numeric_df.mapInArrow(_make_moments_fn(len(columns)), MOMENTS_SCHEMA)
    pair_window = "OVER (PARTITION BY a, b)"
    offsets_df = with_columns(
        moments,
        **{
            f"off_{side}": f"mean_{side} - sum(n * mean_{side}) {pair_window} / sum(n) {pair_window}"
            for side in "ab"
        },
    )
    denominator = "sqrt(sum(square_a + n * off_a * off_a)) * sqrt(sum(square_b + n * off_b * off_b))"
    correlations = aggregate_by(
        offsets_df,
        "a",
        "b",
        n="bigint(sum(n))",
        r=f"try_divide(sum(product + n * off_a * off_b), {denominator})",
        varied="min(low_a) < max(high_a) AND min(low_b) < max(high_b)",
    )
    num_cols = len(columns)
    names_array = f"array({literal_list(columns)})"
    pairs = project(
        df.sparkSession.range(num_cols * num_cols, numPartitions=1),
        a=f"id div {num_cols}",
        b=f"id % {num_cols}",
    )
    return project(
        pairs.join(correlations, ["a", "b"], "left"),
        column_a=f"{names_array}[a]",
        column_b=f"{names_array}[b]",
        pair_count="coalesce(n, 0)",
        correlation="CASE WHEN NOT varied THEN NULL WHEN abs(r) > 1 THEN sign(r) ELSE r END",
    )


def _make_moments_fn(
    num_cols: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function. It is self-contained, so executors do not need this package installed."""

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n, sums, sum_squares, sum_products = np.zeros((4, num_cols, num_cols))
        mins = np.full((num_cols, num_cols), np.inf)
        maxs = np.full((num_cols, num_cols), -np.inf)
        shift = np.full(num_cols, np.nan)
        for batch in batches:
            values = np.column_stack([column.to_numpy() for column in batch.columns])
            not_null = ~np.isnan(values)
            for column in np.flatnonzero(not_null.any(axis=0)):
                valid_rows = values[not_null[:, column]]
                mins[:, column] = np.fmin(mins[:, column], np.fmin.reduce(valid_rows))
                maxs[:, column] = np.fmax(maxs[:, column], np.fmax.reduce(valid_rows))
                if np.isnan(shift[column]):
                    # Shift by a typical value to avoid catastrophic cancellation when values are large.
                    shift[column] = np.median(valid_rows[:, column])
            centered = np.where(not_null, values - shift, 0.0)
            indicator = not_null.astype(float)
            n += indicator.T @ indicator
            sums += centered.T @ indicator
            sum_squares += (centered * centered).T @ indicator
            sum_products += centered.T @ centered
        a, b = np.nonzero(n)
        delta = np.divide(sums, n, out=np.zeros_like(n), where=n > 0)
        mean = shift[:, None] + delta
        sum_squares = sum_squares - sums * delta
        sum_products = sum_products - sums * delta.T
        stats = (
            n,
            mean,
            mean.T,
            sum_squares,
            sum_squares.T,
            sum_products,
            mins,
            mins.T,
            maxs,
            maxs.T,
        )
        arrays = [
            a.astype(np.int32),
            b.astype(np.int32),
            *(stat[a, b] for stat in stats),
        ]
        yield pa.record_batch(
            arrays, names=[field.split()[0] for field in MOMENTS_SCHEMA.split(", ")]
        )

    return compute_partition_moments
