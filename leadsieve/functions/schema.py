"""Schema helpers for operators that accept DataFrames with varying columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from leadsieve.errors import MissingColumnError
from leadsieve.functions.expressions import with_columns, project


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that are columns of ``df``, in the order given."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def require_columns(
    df: DataFrame, names: Iterable[str], table_description: str = "The table"
) -> DataFrame:
    """Return ``df``, raising ``MissingColumnError`` if any of ``names`` is missing."""
    missing_columns = [name for name in names if name not in df.columns]
    if missing_columns:
        raise MissingColumnError(
            f"{table_description} lacks the columns {', '.join(missing_columns)}"
        )
    return df


def add_missing_columns(
    df: DataFrame, names: Iterable[str], data_type: str = "string"
) -> DataFrame:
    """Add a null column for each of ``names`` that is missing from ``df``."""
    return with_columns(
        df,
        **{
            name: f"CAST(NULL AS {data_type})"
            for name in names
            if name not in df.columns
        },
    )


def move_column_to_end(df: DataFrame, column: str) -> DataFrame:
    """Reorder the columns so that ``column`` comes last."""
    return project(df, *(name for name in df.columns if name != column), column)


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]
