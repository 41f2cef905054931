"""Approximate percentiles and quartiles from mergeable sketches whose size does not grow with the row count."""

import json
import math
from collections.abc import Collection, Mapping, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Row

from leadsieve.functions.expressions import (
    with_columns,
    literal_list,
    project,
    aggregate_by,
)
from leadsieve.functions.numeric import constant_array, binary_search_columns
from leadsieve.operators.distributions import QUARTILES
from leadsieve.operators.long_form import create_slot_table, unpivot_numbers
from leadsieve.runtime import break_codegen_stage

# The relative rank error is at most 1 / SKETCH_ACCURACY, and a sketch holds roughly this many entries.
SKETCH_ACCURACY = 2_500

# Number of evenly spaced quantiles used to approximate the distribution.
GRID_POINTS = 500

# Maximum absolute difference between an estimated percentile and the exact one.
PERCENTILE_ERROR = 0.5 / GRID_POINTS + 1 / SKETCH_ACCURACY

# Binary searches per codegen stage. More would make the generated method too large to compile.
SEARCHES_PER_METHOD = 3


def with_estimated_percentiles(
    df: DataFrame, columns: Mapping[str, str], reversed_columns: Collection[str] = ()
) -> DataFrame:
    """Approximate ``with_percentiles`` to within ``PERCENTILE_ERROR`` without joining or shuffling the rows.

    A frequent value spans several grid points and is assigned their midpoint, consistent with average ranking
    of ties. Before any reversal, estimates are monotonically non-decreasing in the value.
    """
    grid_expr = f"array({literal_list((point + 0.5) / GRID_POINTS for point in range(GRID_POINTS))})"
    sketches = aggregate_by(
        unpivot_numbers(df, list(columns)),
        "slot",
        n="count(*)",
        grid=f"percentile_approx(value, {grid_expr}, {SKETCH_ACCURACY})",
    )
    sketches_by_slot = {row.slot: row for row in sketches.collect()}
    searches = [
        _estimate(
            column,
            output_column,
            sketches_by_slot.get(slot),
            column in reversed_columns,
        )
        for slot, (column, output_column) in enumerate(columns.items())
    ]
    for start in range(0, len(searches), SEARCHES_PER_METHOD):
        batch_exprs = {
            name: sql
            for search in searches[start : start + SEARCHES_PER_METHOD]
            for name, sql in search.items()
        }
        df = break_codegen_stage(
            with_columns(df, **batch_exprs).drop(
                *(batch_exprs.keys() - columns.values())
            )
        )
    return df


def estimated_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact count, min and max, and its approximate quartiles (without interpolation)."""
    column_stats = aggregate_by(
        unpivot_numbers(df, columns),
        "slot",
        n="count(*)",
        low="min(value)",
        high="max(value)",
        quartiles=f"percentile_approx(value, array({literal_list(QUARTILES.values())}), {SKETCH_ACCURACY})",
    )
    return project(
        create_slot_table(df.sparkSession, columns).join(column_stats, "slot", "left"),
        "column_name",
        value_count="coalesce(n, 0)",
        min_value="low",
        **{name: f"quartiles[{index}]" for index, name in enumerate(QUARTILES)},
        max_value="high",
    )


def _estimate(
    column: str, output_column: str, sketch: Row | None, reverse: bool
) -> dict[str, str]:
    """Build column expressions that binary search the sketch and write the estimate to ``output_column``."""
    breakpoints, percentiles = (
        _build_step_function(sketch.grid, sketch.n) if sketch else ([], [])
    )
    search_exprs = binary_search_columns(
        f"{output_column}_step", breakpoints, "double", f"double({column})"
    )
    estimate = f"IF({column} IS NULL, 0D, get({constant_array(percentiles, 'double')}, {output_column}_step))"
    return {**search_exprs, output_column: f"1D - {estimate}" if reverse else estimate}


def _build_step_function(
    grid: Sequence[float], value_count: int
) -> tuple[list[str], list[str]]:
    """Return JSON-encoded breakpoints and percentiles: one percentile below the first breakpoint, then one for each."""
    breakpoints, percentiles, cumulative_count = [], [0.5 / value_count], 0
    for point, group in groupby(grid):
        tie_count = len(list(group))
        # The second breakpoint lies just above the grid point and covers values between it and the next one.
        breakpoints += [point, math.nextafter(point, math.inf)]
        percentiles += [
            min((cumulative_count + offset) / GRID_POINTS + 0.5 / value_count, 1.0)
            for offset in (tie_count / 2, tie_count)
        ]
        cumulative_count += tie_count
    return list(map(json.dumps, breakpoints)), list(map(json.dumps, percentiles))
