"""Many-to-one left joins that handle skewed join keys.

A lookup table is broadcast only after its size has been checked. Larger tables use a shuffle join, with hot keys
salted across many tasks. Adaptive query execution alone is not enough: it does not correct skew when the other
side of the join comes directly from an aggregation.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import AtomicType, BinaryType, StringType

from leadsieve.functions.expressions import (
    function_call,
    with_columns,
    literal_list,
    project,
    quoted,
    named_struct,
)
from leadsieve.functions.numeric import total
from leadsieve.runtime import (
    checkpoint_measured,
    run_concurrently,
    break_codegen_stage,
    estimate_size_bytes,
)
from leadsieve.settings import BROADCAST_BYTES, SHUFFLE_PARTITIONS

# The planner estimates sizes from compressed files, so its estimate is multiplied by this safety factor.
COMPRESSION_FACTOR = 8

# Keys with at least this fraction of the rows are salted. MAX_SALTS is enough to bring any key down to that fraction.
HOT_KEY_FRACTION = 0.001
MAX_SALTS = 1000

# More joins per codegen stage would make the generated method too large to compile.
JOINS_PER_METHOD = 6


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    row_key: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``df`` to the lookup ``table``, which must be unique on the join key ``on``.

    ``row_key`` identifies rows and is hashed to salt hot keys. ``keys_from`` has the same join keys as ``df``
    but is cheaper to scan, and is used if hot keys need to be detected.
    """
    return _left_join(
        df,
        *_check_broadcastable(table),
        on,
        row_key,
        df if keys_from is None else keys_from,
    )


def lookup_join_all(
    df: DataFrame,
    tables: Sequence[tuple[DataFrame, Sequence[str]]],
    row_key: Sequence[str],
) -> DataFrame:
    """Apply :func:`lookup_join` for each (table, on), all on columns of ``df``. The tables are computed concurrently."""
    checked_tables = run_concurrently(
        df.sparkSession, (partial(_check_broadcastable, table) for table, _ in tables)
    )
    joined_df = df
    for (table, can_broadcast), (_, on) in zip(checked_tables, tables, strict=True):
        joined_df = _left_join(joined_df, table, can_broadcast, on, row_key, df)
    return joined_df


def filter_by_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join a large table to ``keys_df``. Small key sets are broadcast, so the table is not shuffled."""
    keys_df, can_broadcast = _check_broadcastable(keys_df.distinct())
    return table.join(
        broadcast(keys_df) if can_broadcast else keys_df, keys_df.columns, "left_semi"
    )


def lookup_expressions(
    df: DataFrame,
    table: DataFrame,
    value_exprs: Mapping[str, str],
    row_key: Sequence[str],
) -> DataFrame:
    """Look up several expressions in one (slot, value, result) table, using null-safe equality.

    ``value_exprs`` maps each output column to its lookup expression, which must have the same type as ``value``;
    its index in the mapping is its slot. Slots that fit within the broadcast limit share a single broadcast, and
    only the remaining ones require a shuffle.
    """
    lookup_df = project(
        table,
        _hash="xxhash64(slot, value)",
        _slot="slot",
        _value="value",
        _result="result",
    )
    slots = {name: slot for slot, name in enumerate(value_exprs)}
    lookup_df, sizes = checkpoint_measured(
        lookup_df,
        **{
            name: f"sum(IF(_slot = {slot}, {_row_size_sql(lookup_df)}, 0))"
            for name, slot in slots.items()
        },
    )
    broadcast_columns = _select_within_size_limit(
        {name: size or 0 for name, size in sizes.items()},
        BROADCAST_BYTES.get(df.sparkSession),
    )
    broadcast_df = broadcast(
        lookup_df.filter(
            f"_slot IN ({literal_list([-1, *(slots[name] for name in broadcast_columns)])})"
        )
    )
    result_df = df
    for name, slot in slots.items():
        if name in broadcast_columns:
            result_df = _join_shared_lookup(
                result_df, broadcast_df, slot, value_exprs[name], name
            )
        else:
            # Wrap the join key in a struct to make the comparison null-safe.
            slot_lookup_df = project(
                lookup_df.filter(f"_slot = {slot}"),
                _key=named_struct(value="_value"),
                **{name: "_result"},
            )
            join_key = {"_key": named_struct(value=value_exprs[name])}
            result_df = _salted_join(
                with_columns(result_df, **join_key),
                slot_lookup_df,
                ["_key"],
                row_key,
                project(df, **join_key),
            )
        if (slot + 1) % JOINS_PER_METHOD == 0:
            result_df = break_codegen_stage(result_df)
    return break_codegen_stage(project(result_df, *df.columns, *value_exprs))


def _left_join(
    df: DataFrame,
    table: DataFrame,
    can_broadcast: bool,
    on: Sequence[str],
    row_key: Sequence[str],
    keys_from: DataFrame,
) -> DataFrame:
    if can_broadcast:
        return df.join(broadcast(table), list(on), "left")
    return _salted_join(df, table, on, row_key, keys_from)


def _join_shared_lookup(
    df: DataFrame,
    broadcast_df: DataFrame,
    slot: int,
    value_expr: str,
    output_column: str,
) -> DataFrame:
    """Join on a hash, since a single integer is the fastest join key, then check for an exact match.

    The check uses ``least`` instead of AND. Otherwise the optimizer would add it to the join key and push down
    the slot filter, broadcasting the table once per slot.
    """
    lookup_df = broadcast_df.toDF(
        f"_hash_{slot}", f"_slot_{slot}", f"_value_{slot}", output_column
    )
    exact_match_expr = f"least(_slot_{slot} = {slot}, _value_{slot} <=> {value_expr})"
    return df.join(
        lookup_df,
        expr(f"_hash_{slot} = xxhash64({slot}, {value_expr}) AND {exact_match_expr}"),
        "left",
    )


def _check_broadcastable(table: DataFrame) -> tuple[DataFrame, bool]:
    """Return the table and whether it can be broadcast. Unless it is clearly small, it is checkpointed and measured."""
    max_bytes = BROADCAST_BYTES.get(table.sparkSession)
    if estimate_size_bytes(table) * COMPRESSION_FACTOR <= max_bytes:
        return table, True
    checkpointed_df, metrics = checkpoint_measured(
        table, size=total(_row_size_sql(table))
    )
    return checkpointed_df, metrics["size"] <= max_bytes


def _select_within_size_limit(sizes: Mapping[str, int], max_bytes: int) -> list[str]:
    """Return the names of the smallest entries whose combined size is at most ``max_bytes``."""
    names = sorted(sizes, key=sizes.get)
    return [
        name
        for name, cumulative_size in zip(
            names, accumulate(sizes[name] for name in names)
        )
        if cumulative_size <= max_bytes
    ]


def _row_size_sql(table: DataFrame) -> str:
    """Return SQL that estimates a row's in-memory size in bytes."""
    variable_width_exprs = (
        f"coalesce(octet_length(string({quoted(field.name)})), 0)"
        for field in table.schema
        if isinstance(field.dataType, StringType | BinaryType)
        or not isinstance(field.dataType, AtomicType)
    )
    return " + ".join([f"{8 * (len(table.columns) + 1)}L", *variable_width_exprs])


def _salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    row_key: Sequence[str],
    keys_from: DataFrame,
) -> DataFrame:
    """Left-join with salting: replicate the lookup rows of hot keys once per salt and match each input row to one copy.

    Null is treated as a key, so null-key rows are salted too. The salt is a deterministic hash rather than a
    random number, because a retried task must send every row to the same partition.
    """
    key_hash = function_call("xxhash64", on)
    hot_key_hashes = (
        project(keys_from, key=key_hash).freqItems(["key"], HOT_KEY_FRACTION).first()[0]
    )
    num_salts = min(SHUFFLE_PARTITIONS.get(df.sparkSession), MAX_SALTS)
    salt_count_expr = (
        f"IF({key_hash} IN ({literal_list(hot_key_hashes)}), {num_salts}, 1)"
        if hot_key_hashes
        else "1"
    )
    salted_df = with_columns(
        df, _salt=f"int(pmod({function_call('xxhash64', row_key)}, {salt_count_expr}))"
    )
    replicated_df = with_columns(
        table, _salt=f"explode(sequence(0, {salt_count_expr} - 1))"
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], "left").drop(
        "_salt"
    )
