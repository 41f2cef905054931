"""Readers for the raw CRM tables in a data directory, exported as Parquet or CSV."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadsieve.errors import MissingInputError
from leadsieve.functions.expressions import project
from leadsieve.functions.schema import require_columns
from leadsieve.runtime import run_concurrently
from leadsieve.sources import files
from leadsieve.sources.csv_files import (
    read_header,
    read_text_columns,
    nullify_missing_markers,
)
from leadsieve.sources.schemas import EXPORTED_AT, Entity, ColumnKind

RAW_TYPES = {ColumnKind.INTEGER: "BIGINT", ColumnKind.TIMESTAMP: "TIMESTAMP_NTZ"}

# Set to true if no field in the CSV exports contains a line break, so each file can be split across tasks.
SINGLE_LINE_EXPORTS = "spark.leadsieve.singleLineExports"


def find_export(spark: SparkSession, data_dir: str, entity: Entity) -> str | None:
    """Where an entity lies: for leads, the first of ``crm_leads.parquet``, ``crm_leads.csv`` and ``lead.csv``."""
    candidates = (f"{entity.table}.parquet", f"{entity.table}.csv", entity.export_file)
    return next(
        (
            path
            for name in candidates
            if files.exists(spark, path := f"{data_dir}/{name}")
        ),
        None,
    )


def export_path(spark: SparkSession, data_dir: str, entity: Entity) -> str:
    """Like :func:`find_export`, but raise ``MissingInputError`` if the export is missing."""
    path = find_export(spark, data_dir, entity)
    if path is None:
        raise MissingInputError(
            f"Missing input: no {entity.table} table or {entity.export_file} in {data_dir}"
        )
    return path


def raw_schema(entity: Entity) -> str:
    """Return the declared schema of a raw table as a DDL string."""
    return ", ".join(
        f"{name} {RAW_TYPES.get(kind, 'STRING')}"
        for name, kind in entity.columns.items()
    )


def read_raw(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read a raw table and cast it to its declared schema, regardless of the source column order."""
    path = export_path(spark, data_dir, entity)
    df = (
        spark.read.parquet(path)
        if path.endswith(".parquet")
        else _read_csv_export(spark, path)
    )
    require_columns(
        df, (column for column in entity.columns if column != EXPORTED_AT), path
    )
    source_types = dict(df.dtypes)
    return project(
        df,
        **{
            name: _cast_to_declared_type(name, kind, source_types.get(name))
            for name, kind in entity.columns.items()
        },
    )


def read_crm_tables(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> list[DataFrame]:
    """Read several raw tables concurrently and return them in the requested order."""
    return run_concurrently(
        spark, (partial(read_raw, spark, data_dir, entity) for entity in entities)
    )


def read_by_entity(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> dict[Entity, DataFrame]:
    """Read several raw tables into a dict keyed by entity."""
    return dict(zip(entities, read_crm_tables(spark, data_dir, *entities), strict=True))


def _read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export, preserving ``id`` values verbatim even if they look like missing-value markers."""
    single_line = spark.conf.get(SINGLE_LINE_EXPORTS, "false").lower() == "true"
    df = require_columns(
        read_text_columns(spark, path, read_header(spark, path), single_line),
        ["id"],
        path,
    )
    return nullify_missing_markers(df, keep=["id"]).fillna("", "id")


def _cast_to_declared_type(name: str, kind: ColumnKind, source_type: str | None) -> str:
    expr = name if source_type else "NULL"
    if kind is ColumnKind.INTEGER and source_type == "string":
        # Tools that upcast nullable integer columns to float write 12 as 12.0.
        expr = rf"regexp_replace({name}, r'\.0*\z', '')"
    return f"try_cast({expr} AS {RAW_TYPES.get(kind, 'STRING')})"
