"""Helpers for running NumPy code inside Spark tasks and materializing intermediate DataFrames."""

import ctypes
import math
import sys
import uuid
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadsieve.llm.ragged import lengths_to_offsets
from leadsieve.sources.files import temporary_folder

Columns = Mapping[str, Any]
Materializer = Callable[[DataFrame], DataFrame]

# Texts are processed in slices whose temporary arrays fit in the CPU cache. A longer text gets its own slice.
SLICE_BYTES = 128 * 1024

# Shards with less text than this do not justify the overhead of a separate task.
MIN_SHARD_BYTES = 512 * 1024

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Objects shared by the tasks of a stage within one worker process, keyed by stage id.
_stage_cache: dict[int, dict[Hashable, Any]] = {}


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``column``. An oversized row gets its own slice."""
    for batch in batches:
        sizes = pc.binary_length(batch[column].cast(pa.large_binary())).fill_null(0)
        offsets = lengths_to_offsets(sizes.to_numpy())
        start = 0
        while start < len(batch):
            end = max(
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
                start + 1,
            )
            yield batch.slice(start, end - start)
            start = end


def map_partitions(
    rows: DataFrame,
    convert: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Stream each partition through ``convert``, which yields columns matching the ``ddl`` schema."""
    schema = _prepare_arrow_task(rows, ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _worker_cleanup():
            yield from (
                pa.RecordBatch.from_pydict(columns, schema)
                for columns in convert(batches)
            )

    return rows.mapInArrow(process_partition, ddl)


def map_slices(
    rows: DataFrame,
    convert: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``convert`` to each slice produced by :func:`slice_batches`, without a shuffle."""
    return map_partitions(
        rows, lambda batches: map(convert, slice_batches(batches, column)), ddl
    )


def map_groups(
    rows: DataFrame, keys: list[str], convert: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Apply ``convert`` to each group. The caller must choose grouping keys that bound the group size."""
    schema = _prepare_arrow_task(rows, ddl)

    def process_group(group: pa.Table) -> pa.Table:
        with _worker_cleanup():
            return pa.Table.from_pydict(convert(group), schema)

    return rows.groupBy(*keys).applyInArrow(process_group, ddl)


def cached_for_stage(factory: Callable[..., Any], *args: Hashable) -> Any:
    """Return ``factory(*args)``, cached per worker process until it starts another stage. Call only inside a task."""
    entries = _stage_cache.setdefault(TaskContext.get().stageId(), {})
    key = (factory, args)
    if key not in entries:
        entries[key] = factory(*args)
    return entries[key]


def shard_count(docs: DataFrame, shard_bytes: int) -> int:
    """Return a shard count that keeps the average shard within ``shard_bytes`` and makes use of the available cores."""
    total_bytes = docs.selectExpr(
        "coalesce(sum(coalesce(octet_length(text), 0) + 16L), 1)"
    ).first()[0]
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(total_bytes / shard_bytes),
        min(parallelism, math.ceil(total_bytes / MIN_SHARD_BYTES)),
    )


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame in a shared temporary folder, which is deleted on exit.

    Materialized data survives executor loss, so its shuffle files are released as soon as it is written.
    """

    def materialize(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with temporary_folder(spark, purpose) as folder:
            yield materialize
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)


@contextmanager
def _worker_cleanup() -> Iterator[None]:
    """Evict stale cache entries and free memory. Spark reuses workers, so retained memory carries into later stages."""
    if _stage_cache and TaskContext.get().stageId() not in _stage_cache:
        _stage_cache.clear()
        _release_unused_memory()
    try:
        yield
    finally:
        _release_unused_memory()


def _release_unused_memory() -> None:
    """Return freed pages to the OS, since the Arrow and glibc allocators retain them until explicitly released."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _prepare_arrow_task(rows: DataFrame, ddl: str) -> pa.Schema:
    _ship_library(rows.sparkSession.sparkContext)
    return to_arrow_schema(StructType.fromDDL(ddl))


@cache
def _ship_library(context: SparkContext) -> None:
    """Zip the package source and distribute it to the executors so they do not need it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    zip_path = Path(
        SparkFiles.getRootDirectory(),
        uuid.uuid4().hex,
        f"{package_dir.name}-{uuid.uuid4().hex}.zip",
    )
    zip_path.parent.mkdir()
    with zipfile.ZipFile(zip_path, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    context.addPyFile(str(zip_path))
