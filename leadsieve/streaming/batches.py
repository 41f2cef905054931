"""Read file streams and pass each micro-batch to an idempotent writer."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from leadsieve.functions.expressions import with_columns, aggregate_by
from leadsieve.sources import files
from leadsieve.sources.crm import raw_schema
from leadsieve.sources.merge_table import MergeTable
from leadsieve.sources.schemas import Entity
from leadsieve.sources.tables import create_local_table

# Late data is always accepted, so state is never evicted. RocksDB keeps it on disk, and changelog checkpointing
# persists only each batch's changes.
STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_entity_stream(
    spark: SparkSession, folder: str, entity: Entity, files_per_batch: int | None = None
) -> DataFrame:
    """Return a streaming DataFrame of raw rows from the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(raw_schema(entity))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(files.require_exists(spark, folder))


def process_available(
    stream_df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all available data, then stop. After a restart, the last batch may be replayed to ``write_batch``."""
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    with _with_default_options(stream_df.sparkSession, STATE_STORE_OPTIONS):
        query = writer.start(checkpointLocation=f"{folder}/progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_aggregates(
    aggregates_df: DataFrame, keys: Sequence[str], folder: str
) -> DataFrame:
    """Upsert a streaming aggregation into a table with one row per key. Each batch writes only the changed rows."""
    table = open_upsert_table(aggregates_df, keys, folder)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.merge(
            str(batch_id), with_columns(batch_df, _batch=f"{batch_id}L")
        ):
            # A replayed batch must still be evaluated, or the streaming state would not advance.
            batch_df.write.format("noop").mode("append").save()

    process_available(aggregates_df, folder, upsert_batch, "update")
    return read_current_rows(table, aggregates_df)


def open_upsert_table(
    template_df: DataFrame, keys: Sequence[str], folder: str
) -> MergeTable:
    """Open the table in ``folder``, which resolves each key to the row from its latest batch.

    The table has the columns of ``template_df`` plus ``_batch``.
    """
    value_columns = [name for name in template_df.columns if name not in keys]

    def get_latest_records(df: DataFrame) -> DataFrame:
        return aggregate_by(
            df,
            *keys,
            **{name: f"max_by({name}, _batch)" for name in value_columns},
            _batch="max(_batch)",
        )

    return MergeTable(template_df.sparkSession, f"{folder}/table", get_latest_records)


def read_current_rows(table: MergeTable, template_df: DataFrame) -> DataFrame:
    """Return the current rows of an :func:`open_upsert_table` table, or an empty DataFrame before its first batch."""
    if not table.live_parts():
        return create_local_table(
            template_df.sparkSession, [], template_df.schema.toDDL()
        )
    return table.read().drop("_batch")


@contextmanager
def _with_default_options(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the options that the session has not set. A streaming query copies them when it starts."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
