"""Jobs that build the lead master, model-ready tables, features and summaries from raw CRM tables."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadsieve.operators import activity, cleaning, features, master, sales
from leadsieve.plans.inputs import crm_master
from leadsieve.runtime import run_concurrently
from leadsieve.sources.crm import read_crm_tables, read_raw
from leadsieve.sources.outputs import OutputWriter
from leadsieve.sources.schemas import EVENTS, LEADS, OPPORTUNITIES, ORDERS, TASKS
from leadsieve.sources.tables import read_table

# Use a fixed date instead of the current date so that runs are reproducible.
DEFAULT_AS_OF = datetime.date(2026, 1, 1)


def clean_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, trim and rename the columns of the lead table."""
    return cleaning.clean_leads(read_raw(spark, data_dir, LEADS))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and rename the event columns, returning one row per meeting with its duration."""
    return cleaning.clean_events(read_raw(spark, data_dir, EVENTS))


def task_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the task history into counts and latest dates per person."""
    return activity.task_rollup(read_raw(spark, data_dir, TASKS))


def activity_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write engagement metrics for each lead or contact, aggregated over tasks and meetings."""
    summary = activity.summarize_activity(
        *read_crm_tables(spark, data_dir, TASKS, EVENTS)
    )
    return OutputWriter(spark, output_dir).table("activity_summary", summary)


def opportunity_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a summary of the opportunities and orders that originated from each lead."""
    summary = sales.opportunity_summary(
        *read_crm_tables(spark, data_dir, OPPORTUNITIES, ORDERS)
    )
    return OutputWriter(spark, output_dir).table("opportunity_summary", summary)


def build_lead_master(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_personal: bool = False,
) -> DataFrame:
    """Write one row per lead with its owner, task activity and date differences, excluding personal data by default."""
    return OutputWriter(spark, output_dir).table(
        "lead_master", crm_master(spark, data_dir, keep_personal)
    )


def model_ready_from_master(
    spark: SparkSession,
    master_path: str,
    output_dir: str | None = None,
    keep_owner_is_active: bool = False,
) -> DataFrame:
    """Write training tables with and without the owner id from a stored lead master, and return the former."""
    writer = OutputWriter(spark, output_dir)
    build_table = partial(
        master.model_ready,
        read_table(spark, master_path),
        keep_owner_is_active=keep_owner_is_active,
    )
    tables = {
        "model_ready_with_owner": build_table(),
        "model_ready_no_owner": build_table(keep_owner_id=False),
    }
    return run_concurrently(
        spark, (partial(writer.table, name, df) for name, df in tables.items())
    )[0]


def build_model_ready_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_owner_is_active: bool = False,
) -> DataFrame:
    """Write the lead master and then its training tables, which exclude dates, personal data and conversion ids."""
    writer = OutputWriter(spark, output_dir)
    build_lead_master(spark, data_dir, writer.folder)
    return model_ready_from_master(
        spark, writer.path("lead_master"), writer.folder, keep_owner_is_active
    )


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    signed_task_gaps: bool = False,
) -> DataFrame:
    """Write the ratio, velocity, recency and bucket features of every lead."""
    table = features.feature_table(
        crm_master(spark, data_dir), signed_task_gaps=signed_task_gaps
    )
    return OutputWriter(spark, output_dir).table("features", table)


def lead_contact_features(
    spark: SparkSession, data_dir: str, as_of: datetime.date = DEFAULT_AS_OF
) -> DataFrame:
    """Derive model features using only the lead table."""
    return features.build_contact_features(read_raw(spark, data_dir, LEADS), as_of)
