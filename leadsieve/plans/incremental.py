"""Incrementally updated tables whose update cost scales with the batch size rather than the full history.

Results do not depend on batch boundaries or batch order. Updates are idempotent: replaying a batch ID has no
effect.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from leadsieve.columns import CONVERTED, LEAD_ID
from leadsieve.functions.expressions import function_call, project, aggregate_by
from leadsieve.operators.activity import ROLLUP_AGGREGATIONS, task_rollup
from leadsieve.operators.cleaning import clean_leads, latest_versions, union_all
from leadsieve.operators.master import LEAD_COLUMNS, finalize_master, with_owner
from leadsieve.runtime import checkpoint
from leadsieve.sources.crm import read_crm_tables, read_raw
from leadsieve.sources.merge_table import MergeTable
from leadsieve.sources.outputs import OutputWriter
from leadsieve.sources.schemas import LEADS, TASKS, USERS


def upsert_task_exports(
    spark: SparkSession, exports: Mapping[str, DataFrame], table_dir: str
) -> DataFrame:
    """Upsert raw task exports, keyed by batch ID, into a table of each task's latest version, and return it."""
    table = MergeTable(spark, table_dir, latest_versions)
    for batch_id, tasks in exports.items():
        table.merge(batch_id, latest_versions(tasks))
    return table.read()


class IncrementalLeadMaster:
    """A lead master that ingests new leads and tasks without rescanning earlier tasks.

    The state per person is the lead record, once it has arrived, and the running task aggregates. Owners and
    day counts are added at read time, because a single newer lead changes the age of every other lead.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._outputs = OutputWriter(spark, folder)
        self._people = MergeTable(
            spark, self._outputs.path("people"), _aggregate_per_person
        )

    def apply(self, batch_id: str, new_leads: DataFrame, new_tasks: DataFrame) -> None:
        """Merge one batch of raw leads and tasks. Tasks may arrive before their lead."""
        leads = project(
            clean_leads(new_leads),
            LEAD_ID,
            lead=function_call("struct", [*LEAD_COLUMNS, CONVERTED]),
        )
        self._people.merge(
            batch_id, _aggregate_per_person(union_all([leads, task_rollup(new_tasks)]))
        )

    def read(self, users: DataFrame) -> DataFrame:
        """Return the current lead master, equivalent to a full rebuild from all batches."""
        leads = checkpoint(
            self._people.read()
            .filter("lead IS NOT NULL")
            .select(LEAD_ID, "lead.*", *ROLLUP_AGGREGATIONS)
        )
        return finalize_master(with_owner(leads, users), leads)

    def publish(self, users: DataFrame) -> DataFrame:
        """Overwrite the ``lead_master`` output table with a snapshot of the current master, and return it."""
        return self._outputs.table("lead_master", self.read(users))


def merge_task_export(
    spark: SparkSession, export_dir: str, batch_id: str, table_dir: str
) -> DataFrame:
    """Upsert the task export in ``export_dir`` into the current task table."""
    return upsert_task_exports(
        spark, {batch_id: read_raw(spark, export_dir, TASKS)}, table_dir
    )


def update_lead_master(
    spark: SparkSession, export_dir: str, batch_id: str, master_dir: str
) -> DataFrame:
    """Update a stored lead master from an export containing new leads, new tasks and all users."""
    leads, tasks, users = read_crm_tables(spark, export_dir, LEADS, TASKS, USERS)
    master = IncrementalLeadMaster(spark, master_dir)
    master.apply(batch_id, leads, tasks)
    return master.publish(users)


def _aggregate_per_person(rows: DataFrame) -> DataFrame:
    return aggregate_by(rows, LEAD_ID, lead="max(lead)", **ROLLUP_AGGREGATIONS)
