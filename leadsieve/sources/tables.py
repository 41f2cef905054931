"""Read and write Parquet tables, and create small DataFrames from in-memory rows."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadsieve.sources import files


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, raising an error if it does not exist."""
    return spark.read.parquet(files.require_exists(spark, path))


def write_table(
    frame: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    writer = frame.write.options(**(options or {})).mode("overwrite")
    writer.parquet(files.require_replaceable(frame.sparkSession, path))
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from in-memory rows, such as model terms. Reading it does not start a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
