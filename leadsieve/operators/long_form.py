"""Unpivot columns into (slot, value) rows, so that a single aggregation or join covers all of them.

A slot is a column's index in a list. It is much cheaper to hash and shuffle than the column name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leadsieve.functions.expressions import (
    function_call,
    literal_list,
    project,
    quoted,
    named_struct,
)


def unpivot_values(
    df: DataFrame, value_exprs: Sequence[str], value_type: str, *id_columns: str
) -> DataFrame:
    """Return one (slot, value) row per input row and expression, followed by ``id_columns``."""
    structs = [
        named_struct(slot=str(slot), value=f"CAST({expr} AS {value_type})")
        for slot, expr in enumerate(value_exprs)
    ]
    array_expr = (
        function_call("array", structs)
        if structs
        else f"CAST(array() AS array<struct<slot: int, value: {value_type}>>)"
    )
    return df.selectExpr(f"inline({array_expr})", *id_columns)


def unpivot_strings(
    df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot ``columns`` as strings, keeping null values."""
    return unpivot_values(df, list(map(quoted, columns)), "string", *id_columns)


def unpivot_numbers(
    df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot ``columns`` as doubles, dropping null values."""
    return unpivot_values(df, list(map(quoted, columns)), "double", *id_columns).filter(
        "value IS NOT NULL"
    )


def create_slot_table(spark: SparkSession, column_names: Sequence[str]) -> DataFrame:
    """Return one (slot, column_name) row per name, so that reports can include columns with no values."""
    return project(
        spark.range(len(column_names), numPartitions=1),
        slot="int(id)",
        column_name=slot_to_name(column_names),
    )


def slot_to_name(column_names: Sequence[str]) -> str:
    """Return SQL that maps ``slot`` to its column name."""
    return f"get(array({literal_list(column_names)}), slot)"


def name_to_slot(name_expr: str, column_names: Sequence[str]) -> str:
    """Return SQL that maps a column name to its slot, or to -1 if it is not found."""
    return f"int(array_position(array({literal_list(column_names)}), {name_expr}) - 1)"
