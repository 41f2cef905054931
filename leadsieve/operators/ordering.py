"""Exact global ranks and running totals without moving the whole table into a single partition.

Rows are range-partitioned into slices at sampled boundaries. Each slice is ranked independently by a window
function, and an offset table with a few rows per slice converts local ranks to global ones. The rows are
shuffled once. The sample affects only how balanced the slices are; it never changes the result.

The boundaries include the tie-breakers, so a skewed value, such as one shared by a third of all rows, is split
like any other range. The tied rows then span several slices. They are assigned to separate cells at the ends of
their slices and receive the totals of the entire tie group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from leadsieve.functions.expressions import (
    function_call,
    with_columns,
    project,
    named_struct,
    aggregate_by,
)
from leadsieve.functions.numeric import constant_array, binary_search_columns
from leadsieve.runtime import checkpoint, checkpoint_measured
from leadsieve.settings import (
    WINDOW_GROUP_LIMIT_THRESHOLD,
    SHUFFLE_PARTITIONS,
    SINGLE_SORT_ROWS,
    Setting,
)

# Columns added by rank_rows(), computed within each group.
POSITION = "_position"
ROWS_BEFORE = "_rows_before"
ROWS_THROUGH = "_rows_through"
ROWS_TOTAL = "_rows_total"
RANK_COLUMNS = (POSITION, ROWS_BEFORE, ROWS_THROUGH, ROWS_TOTAL)

# Slices are hash-partitioned; using several per partition evens out the skew from collisions.
SLICES_PER_PARTITION = 4
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 20


def rank_rows(
    rows: DataFrame,
    order_by: str,
    tie_breakers: Sequence[str] = (),
    *,
    within: Sequence[str] = (),
    weights: Mapping[str, str] | None = None,
    single_sort: Setting = SINGLE_SORT_ROWS,
    stored_size: int | None = None,
) -> DataFrame:
    """Rank the rows of each ``within`` group by ``order_by``, ascending.

    Adds ``_position`` (1-based, with ties broken by ``tie_breakers``), ``_rows_before`` (count of smaller
    values), ``_rows_through`` (count of smaller or equal values) and ``_rows_total``. Each entry in ``weights``
    is summed likewise, as ``NAME_through`` and ``NAME_total``. Unused columns are pruned and cost nothing.
    The input is checkpointed first; if it is already materialized, pass its row count as ``stored_size`` to skip this.
    """
    spark = rows.sparkSession
    keyed_df = with_columns(rows, _group=_group_key_sql(within), _order=order_by)
    metrics = {"size": stored_size}
    if stored_size is None:
        keyed_df, metrics = checkpoint_measured(keyed_df, size="count(*)")
    if metrics["size"] <= single_sort.get(spark):
        return _rank_whole_groups(keyed_df, tie_breakers, weights or {})
    num_slices = min(SLICES_PER_PARTITION * SHUFFLE_PARTITIONS.get(spark), MAX_SLICES)
    return _rank_by_cell(
        _assign_cells(keyed_df, tie_breakers, metrics["size"], num_slices),
        tie_breakers,
        weights or {},
    )


def place_by_digest(
    rows: DataFrame,
    digest: str,
    tie_breakers: Sequence[str],
    *,
    within: Sequence[str] = (),
) -> DataFrame:
    """Rank like :func:`rank_rows`, ordered by a hex digest. Its prefix is uniform, so no sampling is needed."""
    num_slices = min(
        SLICES_PER_PARTITION * SHUFFLE_PARTITIONS.get(rows.sparkSession), MAX_SLICES
    )
    cell_expr = f"bigint(conv(left(_order, 6), 16, 10)) * {num_slices} div {16**6}"
    return _rank_by_cell(
        checkpoint(
            with_columns(
                rows, _group=_group_key_sql(within), _order=digest, _cell=cell_expr
            )
        ),
        tie_breakers,
        {},
    )


def average_rank_sql(descending: bool = False) -> str:
    """Return SQL for the rank with ties averaged, given :func:`rank_rows` output. ``descending`` reverses the order."""
    rank_expr = f"({ROWS_BEFORE} + {ROWS_THROUGH} + 1) / 2"
    return f"({ROWS_TOTAL} + 1 - {rank_expr})" if descending else f"({rank_expr})"


def top_n_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    n: int,
    position_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark's window group limit is applied in every task before the shuffle, which shrinks large groups early. It
    only applies to a small ``n``; for a larger one, an extra step first limits each group per input partition.
    """
    if n > WINDOW_GROUP_LIMIT_THRESHOLD.get(rows.sparkSession):
        with_partition_id_df = with_columns(rows, _share="spark_partition_id()")
        rows = _limit_by_row_number(
            with_partition_id_df, [*group_by, "_share"], order_by, n, position_column
        ).drop("_share", position_column)
    return _limit_by_row_number(rows, group_by, order_by, n, position_column)


def first_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: str
) -> DataFrame:
    """Return the first row of each group, with all its columns. Null is treated as a regular group key."""
    return top_n_per_group(rows, group_by, order_by, 1, POSITION).drop(POSITION)


def _limit_by_row_number(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    n: int,
    position_column: str,
) -> DataFrame:
    numbered_df = with_columns(
        rows,
        **{
            position_column: f"row_number() OVER (PARTITION BY {', '.join(group_by)} ORDER BY {order_by})"
        },
    )
    return numbered_df.filter(f"{position_column} <= {n}")


def _group_key_sql(within: Sequence[str]) -> str:
    """Return SQL that combines the group columns into one join key. Struct equality is null-safe for its fields."""
    return function_call("struct", within) if within else "0"


def _local_ranks_sql(
    partition_by: str, tie_breakers: Sequence[str], sum_exprs: Mapping[str, str]
) -> dict[str, str]:
    value_window = f"OVER (PARTITION BY {partition_by} ORDER BY _order)"
    row_window = f"OVER (PARTITION BY {partition_by} ORDER BY {', '.join(['_order', *tie_breakers])})"
    return {
        POSITION: f"bigint(row_number() {row_window})",
        ROWS_BEFORE: f"rank() {value_window} - 1L",
        **{
            f"{name}_through": f"sum({weight}) {value_window}"
            for name, weight in sum_exprs.items()
        },
    }


def _rank_whole_groups(
    keyed_df: DataFrame, tie_breakers: Sequence[str], weights: Mapping[str, str]
) -> DataFrame:
    sum_exprs = {"_rows": "1L", **weights}
    total_exprs = {
        f"{name}_total": f"sum({weight}) OVER (PARTITION BY _group)"
        for name, weight in sum_exprs.items()
    }
    return with_columns(
        keyed_df, **_local_ranks_sql("_group", tie_breakers, sum_exprs), **total_exprs
    ).drop("_group", "_order")


def _assign_cells(
    keyed_df: DataFrame, tie_breakers: Sequence[str], row_count: int, num_slices: int
) -> DataFrame:
    """Assign each row a cell id in sort order.

    Each slice has three cells: rows tied with its lower boundary, interior rows, and rows tied with its upper boundary.
    """
    sort_key = named_struct(
        tie=named_struct(part="xxhash64(_group)", value="_order"),
        **{f"then_{index}": column for index, column in enumerate(tie_breakers)},
    )
    keys_df = project(keyed_df, key=sort_key)
    boundaries = _sample_range_boundaries(keys_df, row_count, num_slices)
    key_type = keys_df.schema["key"].dataType.simpleString()
    temp_columns = {
        "_sort_key": f"CAST({sort_key} AS {key_type})",
        **binary_search_columns("_slice", boundaries, key_type, "_sort_key"),
    }
    boundary_ties = f"{constant_array(boundaries, key_type)}.tie"
    cell_index_expr = f"CASE _sort_key.tie WHEN get({boundary_ties}, _slice - 1) THEN 0 WHEN get({boundary_ties}, _slice) THEN 2 ELSE 1 END"
    return with_columns(
        keyed_df, **temp_columns, _cell=f"3 * _slice + {cell_index_expr}"
    ).drop(*temp_columns)


def _sample_range_boundaries(
    keys_df: DataFrame, row_count: int, num_slices: int
) -> list[str]:
    """Return ascending boundary keys, as JSON, for evenly sized slices. ``num_slices`` bounds the sample size."""
    sample_size = num_slices * SAMPLES_PER_SLICE
    sample_df = (
        keys_df.sample(min(sample_size / row_count, 1.0), seed=0)
        .orderBy("key")
        .limit(2 * sample_size)
    )
    sorted_keys = [row[0] for row in sample_df.selectExpr("to_json(key)").collect()]
    step = max(len(sorted_keys) // num_slices, 1)
    return sorted_keys[step::step]


def _compute_cell_offsets(
    cells_df: DataFrame, sum_exprs: Mapping[str, str]
) -> DataFrame:
    """Compute per-cell offsets from local to global ranks. Cells with the same maximum value form one tie group."""
    cell_totals_df = aggregate_by(
        cells_df,
        "_group",
        "_cell",
        _last="max(_order)",
        **{name: f"sum({weight})" for name, weight in sum_exprs.items()},
    )
    cell_window = "OVER (PARTITION BY _group ORDER BY _last, _cell)"
    tie_window = "OVER (PARTITION BY _group ORDER BY _last)"
    current_tie_window = "OVER (PARTITION BY _group ORDER BY _last RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
    return project(
        cell_totals_df,
        "_group",
        "_cell",
        **{
            f"{POSITION}_offset": f"sum(_rows) {cell_window} - _rows",
            f"{ROWS_BEFORE}_offset": f"sum(_rows) {tie_window} - sum(_rows) {current_tie_window}",
        },
        **{
            f"{name}_through_offset": f"sum({name}) {tie_window} - {name}"
            for name in sum_exprs
        },
        **{
            f"{name}_total": f"sum({name}) OVER (PARTITION BY _group)"
            for name in sum_exprs
        },
    )


def _rank_by_cell(
    cells_df: DataFrame, tie_breakers: Sequence[str], weights: Mapping[str, str]
) -> DataFrame:
    sum_exprs = {"_rows": "1L", **weights}
    local_rank_exprs = _local_ranks_sql("_group, _cell", tie_breakers, sum_exprs)
    joined_df = with_columns(cells_df, **local_rank_exprs).join(
        _compute_cell_offsets(cells_df, sum_exprs), ["_group", "_cell"], "left"
    )
    ranked_df = with_columns(
        joined_df, **{name: f"{name} + {name}_offset" for name in local_rank_exprs}
    )
    return ranked_df.drop(
        "_group", "_order", "_cell", *(f"{name}_offset" for name in local_rank_exprs)
    )
