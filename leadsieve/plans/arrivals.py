"""Streaming jobs over a landing directory of Parquet files. Each run processes the available files, then stops."""

from pyspark.sql import DataFrame, SparkSession

from leadsieve.models.selection import load_model
from leadsieve.sources.crm import read_crm_tables
from leadsieve.sources.schemas import LEADS, TASKS, USERS
from leadsieve.streaming import lead_scoring, task_activity
from leadsieve.streaming.batches import read_entity_stream


def update_task_rollup(
    spark: SparkSession, arrivals_dir: str, table_dir: str
) -> DataFrame:
    """Update the task counts and latest task dates per person from new task files."""
    return task_activity.keep_task_rollup(
        read_entity_stream(spark, arrivals_dir, TASKS), table_dir
    )


def update_weekly_owner_activity(
    spark: SparkSession, arrivals_dir: str, table_dir: str
) -> DataFrame:
    """Update the weekly count of tasks created per owner from new task files."""
    return task_activity.keep_weekly_owner_activity(
        read_entity_stream(spark, arrivals_dir, TASKS), table_dir
    )


def freeze_scoring(
    spark: SparkSession, data_dir: str, model_path: str, frozen_dir: str
) -> DataFrame:
    """Fit and save the artifacts needed to score incoming leads, and return the fitted category rates."""
    tables = read_crm_tables(spark, data_dir, LEADS, TASKS, USERS)
    lead_scoring.save_scoring_artifacts(
        *tables, load_model(spark, model_path), frozen_dir
    )
    return lead_scoring.FrozenScoring.load(spark, frozen_dir).scorecard.encoding.table


def score_new_leads(
    spark: SparkSession, arrivals_dir: str, frozen_dir: str, table_dir: str
) -> DataFrame:
    """Score the leads in new files with the saved scorecard and model, and return all leads scored so far."""
    return lead_scoring.score_lead_stream(
        read_entity_stream(spark, arrivals_dir, LEADS), frozen_dir, table_dir
    )
