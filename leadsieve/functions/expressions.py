"""Helpers for quoting and building Spark SQL expressions and applying them to DataFrames.

Columns are written as SQL strings so that each expression reaches the JVM in a single call. With the Column API,
building the plans for this library's wide tables takes longer than running them on small inputs.
"""

import datetime
import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

Constant = str | bool | int | float | datetime.date | None


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Constant) -> str:
    """Render a Python constant as a SQL literal. Floats become doubles, never decimals."""
    match value:
        case None:
            return "NULL"
        case str():
            # Escape dollar signs because Spark applies ${...} variable substitution to SQL text.
            return (
                "'"
                + value.replace("\\", "\\\\")
                .replace("'", "\\'")
                .replace("$", "\\u0024")
                + "'"
            )
        case float():
            return (
                f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
            )
        case datetime.date():
            return f"DATE'{value.isoformat()}'"
        case _:
            return str(value)


def literal_list(values: Iterable[Constant]) -> str:
    """Render constants as comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def function_call(function_name: str, arguments: Iterable[str]) -> str:
    """Build a SQL function call with any number of arguments."""
    return f"{function_name}({', '.join(arguments)})"


def named_struct(**fields: str) -> str:
    """Build a struct expression with the given fields."""
    return function_call(
        "named_struct", (f"{literal(name)}, {sql}" for name, sql in fields.items())
    )


def explode_structs(structs: Iterable[str]) -> str:
    """Explode each row into one row per :func:`named_struct` expression."""
    return f"inline({function_call('array', structs)})"


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from (condition, result) pairs, evaluated in order."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {otherwise} END"


def map_lookup(value: str, mapping: Mapping[str, Constant]) -> str:
    """Look up ``value`` in a small map of constants, returning null if it is not found."""
    return f"try_element_at(map({literal_list(item for pair in mapping.items() for item in pair)}), {value})"


def aliased_columns(columns: Mapping[str, str]) -> list[Column]:
    """Build aliased Columns from a mapping of names to SQL expressions."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in columns.items()]


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns. An expression may reference new columns that are listed before it."""
    return df.withColumns({name: expr(sql) for name, sql in columns.items()})


def project(df: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the named columns, followed by the computed ones."""
    return df.selectExpr(
        *map(quoted, kept),
        *(f"{sql} AS {quoted(name)}" for name, sql in columns.items()),
    )


def aggregate_by(df: DataFrame, /, *keys: str, **aggregations: str) -> DataFrame:
    """Group by ``keys`` and compute the given aggregations. Without keys, return a single row."""
    return df.groupBy(*keys).agg(*aliased_columns(aggregations))
