"""Helpers for Spark sessions, reliable checkpoints and concurrent actions."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from leadsieve.functions.expressions import aliased_columns, named_struct

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 16

SMALL_TABLE_BYTES = 24 * 1024 * 1024
MIN_PARTITION_BYTES = 200 * 1024

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # These three only reduce planning and code generation overhead, which is significant for these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with defaults tuned for the jobs. They also run on any other session."""
    builder = SparkSession.builder.appName("leadsieve").config(
        map={**SESSION_DEFAULTS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, accessible to all executors.

    Only a local session may fall back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="leadsieve-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_measured(
    frame: DataFrame, /, **measures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame`` and compute global aggregates in the same pass, returning them as decoded JSON values.

    The aggregates are read from the executed plan. An ``Observation`` would block on a listener event, which
    a busy application may drop, and in Spark 4.1 it prevents the session's MLlib models from being serialized.
    """
    observation_name = f"measures-{uuid.uuid4().hex}"
    observed = frame.observe(observation_name, *aliased_columns(measures))
    checkpointed = checkpoint(observed)
    return checkpointed, json.loads(
        observed._jdf.queryExecution().observedMetrics().apply(observation_name).json()
    )


def spill(frame: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but materialize ``frame`` as a temporary Parquet table.

    Intended for iterative jobs. A checkpoint inherits its plan's size estimate, which each subsequent join
    multiplies; a Parquet table resets the estimate to its actual size. It is deleted when the application exits.
    """
    spark = frame.sparkSession
    path = new_scratch_dir(spark, "step")
    frame.write.parquet(path)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(frame.schema).parquet(path)


def spill_measured(
    frame: DataFrame, /, **measures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`checkpoint_measured`, but via Parquet so reads of a wide table benefit from column pruning."""
    materialized = spill(frame)
    metrics_df = materialized.selectExpr(
        f"to_json({named_struct(**measures)}, map('ignoreNullFields', 'false'))"
    )
    return materialized, json.loads(metrics_df.first()[0])


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for ``frame``, which is derived from its input file sizes."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition a table of a few megabytes by ``keys``, so downstream steps do not run in a single task.

    Larger tables already have enough partitions and are returned unchanged.
    """
    size_bytes = estimate_size_bytes(frame)
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(size_bytes // MIN_PARTITION_BYTES, parallelism)
    return (
        frame.repartition(num_partitions, *keys)
        if num_partitions > 1 and size_bytes <= SMALL_TABLE_BYTES
        else frame
    )


def break_codegen_stage(frame: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without a shuffle.

    Spark generates a single method for a chain of joins and projections, and the JVM does not JIT-compile very long
    methods, making them ten times slower. Coalescing to more partitions than exist is a no-op that breaks the chain.
    """
    return frame.coalesce(2**31 - 1)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
