"""Shared SQL helpers, mainly for keying and sampling rows in tables whose ids may be null or duplicated."""

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame

from leadsieve.functions.expressions import (
    function_call,
    with_columns,
    project,
    named_struct,
    aggregate_by,
)
from leadsieve.operators.lookups import lookup_join
from leadsieve.operators.ordering import top_n_per_group


def ascii_lower(text_expr: str) -> str:
    """Return a SQL expression that lowercases only the ASCII letters A to Z."""
    return f"translate({text_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def row_key(*content_columns: str, id_column: str = "doc_id") -> str:
    """Return a SQL expression for a null-safe join key that matches rows with the same id and content."""
    return named_struct(
        **{id_column: f"bigint({id_column})"},
        content=function_call("xxhash64", content_columns),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_on_row_key(
    docs: DataFrame, lookup_df: DataFrame, *content_columns: str
) -> tuple[DataFrame, str]:
    """Join ``docs`` to a (key, value) table on :func:`row_key`. Return the result and the added column's name."""
    value_column = unique_column_name(docs, "_value")
    keyed_df = project(docs, row="struct(*)", key=row_key(*content_columns))
    return (
        lookup_join(keyed_df, lookup_df, ["key"], ["key"]).selectExpr(
            "row.*", f"value AS {value_column}"
        ),
        value_column,
    )


def sample_per_class(
    df: DataFrame, label: str, key: Sequence[str], limit: int
) -> DataFrame:
    """Sample up to ``limit`` rows per ``label``, taking those with the smallest ``key`` hashes.

    Each class is first downsampled to somewhat more than the limit, so no task has to rank a large class in full.
    """
    fractions = aggregate_by(df, label, _share=f"{2 * limit + 100} / count(*)")
    hashed_df = with_columns(
        lookup_join(df, fractions, [label], key),
        _draw=f"{function_call('xxhash64', key)} / pow(2, 64) + 0.5",
    )
    downsampled_df = hashed_df.filter("_draw <= _share")
    return project(
        top_n_per_group(downsampled_df, [label], "_draw", limit, "_place"), *df.columns
    )
