"""Helpers for building small tables and comparing results."""

import csv
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from leadsieve import settings
from leadsieve.sources.crm import raw_schema
from leadsieve.sources.schemas import Entity
from leadsieve.sources.tables import create_local_table

# Force large-data query plans on small tables: broadcast joins are disabled and every sort is distributed.
LARGE_DATA_CONF = {
    settings.BROADCAST_BYTES.key: "0",
    settings.SINGLE_SORT_ROWS.key: "0",
    settings.SINGLE_SORT_VALUES.key: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_raw_table(
    spark: SparkSession, entity: Entity, *records: Mapping[str, object]
) -> DataFrame:
    """Build a raw CRM table from ``records``, filling unspecified columns with null."""
    return create_local_table(
        spark,
        [[record.get(name) for name in entity.columns] for record in records],
        raw_schema(entity),
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return _sort_rows(
        map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    )


def split_into_three_batches(df: DataFrame) -> list[DataFrame]:
    """Split the rows into three disjoint batches by row hash."""
    return [
        df.filter(f"pmod(xxhash64({', '.join(df.columns)}), 3) = {batch}")
        for batch in range(3)
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


def read_report(folder: Path | str) -> list[dict[str, str]]:
    """Read the rows of a CSV report in file order, without using Spark."""
    csv.field_size_limit(1 << 24)
    rows = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(actual, expected, strict=True):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted


def _sort_rows(rows: Iterable[Sequence]) -> list:
    def sort_key(row: Sequence) -> list[tuple]:
        return [
            (value is not None, round(value, 7) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)
