"""Materialized empirical CDFs that give the exact percentile of any new value without re-sorting the stored values.

A percentile lookup is an as-of join: it finds the largest stored value at or below the new one. To turn that into
an equi-join, each column's range is split into equal-width grid cells, and every cell also stores the CDF at its
lower edge. A batch then needs only the cells that its values fall in.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from leadsieve.functions.expressions import (
    with_columns,
    literal,
    literal_list,
    project,
    aggregate_by,
)
from leadsieve.operators.cleaning import union_all
from leadsieve.operators.distributions import Distribution, value_counts
from leadsieve.operators.long_form import unpivot_values
from leadsieve.operators.lookups import lookup_expressions, filter_by_keys
from leadsieve.runtime import checkpoint

VALUES_PER_CELL = 16


class Grid(NamedTuple):
    """A column's value range and cell width. The width is a power of two, so all edges are exact in floating point."""

    low: float = 0.0
    high: float = 0.0
    width: float = 1.0

    @classmethod
    def covering(cls, low: float, high: float, distinct_count: int) -> "Grid":
        _, exponent = math.frexp(
            (high - low) * VALUES_PER_CELL / distinct_count or abs(high)
        )
        return cls(low, high, math.ldexp(1, exponent))

    @property
    def cells(self) -> range:
        return range(
            math.floor(self.low / self.width), math.floor(self.high / self.width) + 1
        )


@dataclass(frozen=True)
class FrozenDistribution:
    """The empirical CDFs of several columns.

    ``steps`` has one row (slot, cell, value, share) per stored value and cell edge; ``grids`` is in slot order.
    """

    steps: DataFrame
    grids: Mapping[str, Grid]

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> "FrozenDistribution":
        """Build the CDFs from the non-null values of ``columns``. A column with none is treated as a single 0."""
        counts_df = checkpoint(value_counts(rows, columns))
        slot_stats = aggregate_by(
            counts_df, "slot", low="min(value)", high="max(value)", size="count(*)"
        ).collect()
        grids_by_slot = {slot: Grid.covering(*stats) for slot, *stats in slot_stats}
        grids = {
            column: grids_by_slot.get(slot, Grid())
            for slot, column in enumerate(columns)
        }
        edge_dfs = (
            project(
                rows.sparkSession.range(
                    grid.cells.start,
                    grid.cells.stop,
                    numPartitions=1 + len(grid.cells) // 10**6,
                ),
                slot=str(slot),
                value=f"id * {literal(grid.width)}",
                ties="0L" if slot in grids_by_slot else "1L",
            )
            for slot, grid in enumerate(grids.values())
        )
        distribution_df = Distribution.from_counts(
            union_all([counts_df, *edge_dfs]), columns
        ).table
        return cls(
            checkpoint(
                project(
                    distribution_df,
                    "slot",
                    "value",
                    cell=_grid_cell_sql(grids),
                    share="cum_count / n",
                )
            ),
            grids,
        )

    def attach(
        self, rows: DataFrame, output_columns: Sequence[str], row_key: Sequence[str]
    ) -> DataFrame:
        """Add, per column, the fraction of stored values at or below the row's. Null is treated as the minimum."""
        value_exprs = [
            f"least(coalesce(double({column}), {literal(grid.low)}), {literal(grid.high)})"
            for column, grid in self.grids.items()
        ]
        lookup_keys_df = checkpoint(
            with_columns(
                unpivot_values(rows, value_exprs, "double").distinct(),
                cell=_grid_cell_sql(self.grids),
            )
        )
        cell_steps_df = filter_by_keys(
            self.steps, lookup_keys_df.select("slot", "cell")
        )
        forward_filled_df = with_columns(
            union_all([lookup_keys_df, cell_steps_df]),
            result="max(share) OVER (PARTITION BY slot, cell ORDER BY value)",
        )
        percentiles_df = lookup_expressions(
            rows,
            forward_filled_df.filter("share IS NULL"),
            dict(zip(output_columns, value_exprs, strict=True)),
            row_key,
        )
        return percentiles_df.fillna(0.0, list(output_columns))


def _grid_cell_sql(grids: Mapping[str, Grid]) -> str:
    return f"floor(value / array({literal_list(grid.width for grid in grids.values())})[slot])"
