"""Input loaders shared across jobs."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from leadsieve.columns import FEATURES, LABEL, LEAD_ID
from leadsieve.functions.expressions import literal, project
from leadsieve.functions.parsing import to_date
from leadsieve.models.linear import LinearModel
from leadsieve.operators.activity import task_rollup
from leadsieve.operators.features import (
    FEATURE_INPUTS,
    feature_table,
    prepare_model_inputs,
    with_features,
)
from leadsieve.operators.master import lead_master
from leadsieve.operators.splitting import stratified_split, training_labels
from leadsieve.runtime import checkpoint, repartition_if_small
from leadsieve.sources.crm import read_crm_tables
from leadsieve.sources.schemas import EXPORTED_AT, LEADS, TASKS, USERS
from leadsieve.sources.tables import read_table

MODEL_TERMS_FILE = "model_terms.parquet"


def crm_master(
    spark: SparkSession, data_dir: str, keep_personal: bool = False
) -> DataFrame:
    """Return the lead master for ``data_dir`` without materializing it."""
    return _build_master(
        *read_crm_tables(spark, data_dir, LEADS, TASKS, USERS), keep_personal
    )


def crm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table for ``data_dir`` without materializing it."""
    return feature_table(crm_master(spark, data_dir))


def checkpointed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table with its inputs checkpointed for reuse. Ratios are cheaper to recompute than to store."""
    return feature_table(
        checkpoint(project(crm_master(spark, data_dir), *FEATURE_INPUTS))
    )


def features_before(
    spark: SparkSession, data_dir: str, cutoff_date: datetime.date
) -> DataFrame:
    """Like :func:`checkpointed_features`, using only leads created and tasks exported before ``cutoff_date``."""
    leads, tasks, users = read_crm_tables(spark, data_dir, LEADS, TASKS, USERS)
    leads = leads.filter(f"{to_date('created_date')} < {literal(cutoff_date)}")
    tasks = tasks.filter(f"date({EXPORTED_AT}) < {literal(cutoff_date)}")
    return feature_table(
        checkpoint(project(_build_master(leads, tasks, users), *FEATURE_INPUTS))
    )


def split_features(
    spark: SparkSession, data_dir: str, whole_table: bool = False
) -> DataFrame:
    """Return the 20 features, or the whole feature table, as checkpointed model inputs with ``label`` and ``split``."""
    leads, tasks, users = read_crm_tables(spark, data_dir, LEADS, TASKS, USERS)
    split = stratified_split(training_labels(leads))
    checkpointed = checkpoint(
        project(
            _build_master(leads, tasks, users).join(split, LEAD_ID),
            *FEATURE_INPUTS,
            LABEL,
            "split",
        )
    )
    features = prepare_model_inputs(with_features(checkpointed))
    return (
        features
        if whole_table
        else project(features, LEAD_ID, *FEATURES, LABEL, "split")
    )


def load_saved_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> LinearModel:
    """Load the linear model from ``model_path``, defaulting to the one in ``data_dir``."""
    return LinearModel.from_table(
        read_table(spark, model_path or f"{data_dir}/{MODEL_TERMS_FILE}")
    )


def _build_master(
    leads: DataFrame, tasks: DataFrame, users: DataFrame, keep_personal: bool = False
) -> DataFrame:
    return lead_master(
        repartition_if_small(leads, "id"),
        task_rollup(tasks),
        users,
        keep_personal=keep_personal,
    )
