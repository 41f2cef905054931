"""Incrementally maintain task aggregates from a stream of task exports."""

from pyspark.sql import DataFrame

from leadsieve.columns import LEAD_ID
from leadsieve.errors import InputError
from leadsieve.functions.expressions import with_columns, literal, project, aggregate_by
from leadsieve.functions.parsing import to_date
from leadsieve.operators.activity import IS_HIGH_PRIORITY, task_rollup
from leadsieve.operators.lookups import filter_by_keys
from leadsieve.sources.merge_table import MergeTable
from leadsieve.streaming.batches import (
    read_current_rows,
    upsert_aggregates,
    open_upsert_table,
    process_available,
)

# A row is late if it was exported more than this many calendar days after its task was created.
LATE_AFTER_DAYS = 7

OWNER_WEEK_KEY = ("owner_id", "week_start")


def keep_task_rollup(tasks: DataFrame, folder: str) -> DataFrame:
    """Update the task rollup in ``folder`` from a stream of raw tasks, and return it."""
    return upsert_aggregates(task_rollup(tasks), [LEAD_ID], folder)


def keep_weekly_owner_activity(tasks: DataFrame, folder: str) -> DataFrame:
    """Update the weekly owner activity in ``folder`` from a stream of raw tasks, and return it.

    Late data is always accepted and corrects past weeks, so every task must be retained. Tasks are stored in a table
    that is read and written in bulk, because a state store would need several lookups and writes per row. Each batch
    recomputes the weeks it affects.
    """
    spark = tasks.sparkSession
    facts_df = task_facts(tasks)
    aggregates_df = weekly_owner_activity(facts_df)
    facts_table = MergeTable(spark, f"{folder}/tasks", _deduplicate_task_facts)
    weekly_table = open_upsert_table(aggregates_df, OWNER_WEEK_KEY, folder)
    if weekly_table.live_parts() and not facts_table.live_parts():
        raise InputError(
            f"{folder} holds weekly totals without their tasks; build the table again in a new folder"
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        facts_table.merge(str(batch_id), _deduplicate_task_facts(batch_df))
        affected_keys_df = spark.read.parquet(facts_table.live_parts()[-1]).select(
            *OWNER_WEEK_KEY
        )
        # The lower bound lets the scan skip files that contain only older weeks.
        min_week_start = f"date_from_unix_date({literal(affected_keys_df.selectExpr('unix_date(min(week_start))').first()[0])})"
        affected_facts_df = facts_table.read(
            lambda df: filter_by_keys(
                df.filter(f"week_start >= {min_week_start}"), affected_keys_df
            )
        )
        weekly_table.merge(
            str(batch_id),
            with_columns(
                weekly_owner_activity(affected_facts_df), _batch=f"{batch_id}L"
            ),
        )

    process_available(facts_df, folder, upsert_batch)
    return read_current_rows(weekly_table, aggregates_df)


def task_facts(tasks: DataFrame) -> DataFrame:
    """Return (id, owner_id, week_start, is_high, is_on_time) for each raw row with an owner and a creation date."""
    valid_df = with_columns(tasks, created=to_date("created_date")).filter(
        "owner_id IS NOT NULL AND created IS NOT NULL"
    )
    return project(
        valid_df,
        "id",
        "owner_id",
        week_start="date_sub(created, weekday(created))",
        is_high=IS_HIGH_PRIORITY,
        is_on_time=f"datediff(date(exported_at), created) <= {LATE_AFTER_DAYS}",
    )


def weekly_owner_activity(facts: DataFrame) -> DataFrame:
    """Count distinct tasks, tasks ever marked high priority and tasks never exported on time, per owner and week.

    ``facts`` is the output of :func:`task_facts`, deduplicated to one row per task, owner and creation week.
    """
    return aggregate_by(
        facts,
        *OWNER_WEEK_KEY,
        task_count="count(*)",
        high_priority_task_count="count_if(is_high)",
        late_task_count="count(*) - count_if(is_on_time)",
    )


def _deduplicate_task_facts(facts: DataFrame) -> DataFrame:
    """Deduplicate to one row per task, owner and week. A flag is true if it is true in any duplicate.

    Repartitions first, because duplicates are too rare for map-side aggregation to pay off.
    """
    dedup_keys = ("id", *OWNER_WEEK_KEY)
    return aggregate_by(
        facts.repartition(*dedup_keys),
        *dedup_keys,
        is_high="max(is_high)",
        is_on_time="max(is_on_time)",
    )
