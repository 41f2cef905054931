"""Compute exact distributions, percentiles and quartiles for many numeric columns at once.

Rows are pre-aggregated to one count per column and distinct value before any shuffle. Lead features are
counts, days and ratios of the two, so cardinality stays low regardless of the number of leads, and a percentile
is a single hash lookup. High-cardinality columns fall back to a range-partitioned sort and a salted join.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from leadsieve.functions.expressions import (
    with_columns,
    literal,
    literal_list,
    project,
    quoted,
    named_struct,
    aggregate_by,
)
from leadsieve.operators.long_form import (
    create_slot_table,
    slot_to_name,
    unpivot_numbers,
    unpivot_values,
)
from leadsieve.operators.lookups import lookup_expressions
from leadsieve.operators.ordering import rank_rows
from leadsieve.settings import SINGLE_SORT_VALUES

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Average rank of a value, evaluated on its row in a distribution table.
AVERAGE_RANK_EXPR = "(cum_count - (ties - 1) / 2)"


@dataclass(frozen=True)
class Distribution:
    """Cumulative frequency table for a set of numeric columns.

    ``table`` has one row (slot, value, ties, cum_count, n) per column and distinct non-null value. ``slot`` is the
    column's index in ``columns``. Of the ``n`` counted values in that column, ``ties`` equal ``value`` and
    ``cum_count`` are less than or equal to it.
    """

    table: DataFrame
    columns: tuple[str, ...]

    @classmethod
    def of(
        cls, rows: DataFrame, columns: Sequence[str], counted: str = "true"
    ) -> "Distribution":
        """Build from the rows matching the ``counted`` predicate. Values found only in other rows get 0 ties."""
        return cls.from_counts(value_counts(rows, columns, counted), columns)

    @classmethod
    def from_counts(cls, counts: DataFrame, columns: Sequence[str]) -> "Distribution":
        """Build from value counts with one row (slot, value, ties) per column and value."""
        ranked_df = rank_rows(
            counts,
            "value",
            within=["slot"],
            weights={"held": "ties"},
            single_sort=SINGLE_SORT_VALUES,
        )
        return cls(
            project(
                ranked_df, *counts.columns, cum_count="held_through", n="held_total"
            ),
            tuple(columns),
        )

    def attach(
        self,
        rows: DataFrame,
        output_cols: Sequence[str],
        result_expr: str,
        row_key: Sequence[str],
    ) -> DataFrame:
        """Look up each column's value in the distribution and add ``result_expr`` for that entry, or null if unmatched."""
        lookup_keys = {
            name: _as_double(column)
            for name, column in zip(output_cols, self.columns, strict=True)
        }
        return lookup_expressions(
            rows,
            project(self.table, "slot", "value", result=result_expr),
            lookup_keys,
            row_key,
        )

    def quartiles(self) -> DataFrame:
        """Return (slot, value_count, min_value, q1, median, q3, max_value) per non-empty column, interpolating linearly."""
        return aggregate_by(
            self.table.filter("ties > 0"),
            "slot",
            value_count="max(n)",
            min_value="min(value)",
            **{name: _quantile_sql(quantile) for name, quantile in QUARTILES.items()},
            max_value="max(value)",
        )

    def describe(self) -> DataFrame:
        """Return ``column_name``, quartiles and deviations from the median for every column, including empty ones.

        ``deviation`` and ``squared_deviation`` are sums over all values. Centering on the median avoids catastrophic
        cancellation in the variance and gives exactly 0 for a constant column.
        """
        quartiles = self.quartiles()
        # One row per column, so the broadcast size is bounded by the schema.
        joined_df = self.table.join(broadcast(quartiles), "slot")
        stats_df = aggregate_by(
            joined_df,
            *quartiles.columns,
            deviation="sum(ties * (value - median))",
            squared_deviation="sum(ties * pow(value - median, 2))",
        )
        slots_df = create_slot_table(self.table.sparkSession, self.columns)
        return (
            slots_df.join(stats_df, "slot", "left")
            .fillna(0, "value_count")
            .drop("slot")
        )


def value_counts(
    rows: DataFrame, columns: Sequence[str], counted: str = "true"
) -> DataFrame:
    """Return (slot, value, ties) per column and distinct non-null value."""
    long_df = unpivot_numbers(with_columns(rows, _counted=counted), columns, "_counted")
    return aggregate_by(long_df, "slot", "value", ties="count_if(_counted)")


def with_percentiles(
    rows: DataFrame,
    columns: Mapping[str, str],
    row_key: Sequence[str],
    reverse: Collection[str] = (),
) -> DataFrame:
    """Add each column's percentile rank (average rank / non-null count) under its mapped name. Nulls get 0.

    Columns in ``reverse`` get 1 minus that value. Both cases use a single division, so equal fractions produce
    identical doubles. ``rows`` is read twice and should be materialized.
    """
    distribution = Distribution.of(rows, list(columns))
    is_reversed = (
        f"get(array({literal_list(column in reverse for column in columns)}), slot)"
    )
    percentile_expr = (
        f"IF({is_reversed}, n - {AVERAGE_RANK_EXPR}, {AVERAGE_RANK_EXPR}) / n"
    )
    ranked_df = distribution.attach(
        rows, list(columns.values()), percentile_expr, row_key
    )
    return with_columns(
        ranked_df,
        **{
            name: f"coalesce({name}, {literal(float(column in reverse))})"
            for column, name in columns.items()
        },
    )


def build_percentile_table(
    rows: DataFrame, columns: Sequence[str], row_key: Sequence[str]
) -> DataFrame:
    """Return one row per input row and column, with its value and three percentiles.

    ``percentile`` matches :func:`with_percentiles`, and ``inverse_percentile`` is 1 minus that.
    ``filled_percentile`` ranks all rows after imputing nulls with the median. Imputation only adds one block of
    ties at the median, so it is derived from the same distribution without ranking again.
    """
    distribution = Distribution.of(rows, columns)
    median_stats = _compute_median_fills(distribution)
    row_count = rows.count()
    rank_cols = [f"_rank_{slot}" for slot in range(len(columns))]
    ranked_df = distribution.attach(rows, rank_cols, AVERAGE_RANK_EXPR, row_key)
    structs = [
        named_struct(number=quoted(column), rank=rank_col)
        for column, rank_col in zip(columns, rank_cols, strict=True)
    ]
    long_df = unpivot_values(
        ranked_df, structs, "struct<number: double, rank: double>", *row_key
    )
    # One row per column, so the broadcast size is bounded by the schema.
    long_df = long_df.withColumnRenamed("value", "entry").join(
        broadcast(median_stats), "slot", "left"
    )
    long_df = with_columns(long_df, nulls=f"{row_count} - coalesce(n, 0)")
    return project(
        long_df,
        *row_key,
        feature=slot_to_name(columns),
        value="entry.number",
        percentile="coalesce(entry.rank / n, 0D)",
        inverse_percentile="1D - percentile",
        filled_percentile=f"""CASE WHEN entry.number < median THEN entry.rank
                                   WHEN entry.number > median THEN entry.rank + nulls
                                   ELSE coalesce(below, 0) + (coalesce(equal, 0) + nulls + 1) / 2 END / {row_count}""",
    )


def median(rows: DataFrame, column: str) -> float | None:
    """Return the exact median of a column, averaging the two middle values for an even count."""
    median_rows = Distribution.of(rows, [column]).quartiles().select("median").collect()
    return median_rows[0][0] if median_rows else None


def _as_double(column: str) -> str:
    return f"double({quoted(column)})"


def _quantile_sql(quantile: float) -> str:
    """Build an aggregate expression for the interpolated value at zero-based position ``quantile * (n - 1)``."""
    fraction = literal(quantile)
    lower = f"min(IF(cum_count > floor({fraction} * (n - 1)), value, NULL))"
    upper = f"min(IF(cum_count > ceil({fraction} * (n - 1)), value, NULL))"
    return f"{lower} + ({upper} - {lower}) * ({fraction} * (max(n) - 1) % 1)"


def _compute_median_fills(distribution: Distribution) -> DataFrame:
    """Return each non-empty column's value count, median, and counts of values below and equal to the median."""
    medians = distribution.quartiles().select("slot", "median")
    # One row per column, so the broadcast size is bounded by the schema.
    return aggregate_by(
        distribution.table.join(broadcast(medians), "slot"),
        "slot",
        "n",
        "median",
        below="sum(IF(value < median, ties, 0))",
        equal="sum(IF(value = median, ties, 0))",
    )
