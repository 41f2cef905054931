"""Score incoming leads with a frozen scorecard and model, so that scores never change once written."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leadsieve.columns import FEATURES, LEAD_ID, PRIORITY_COLUMNS
from leadsieve.errors import MissingInputError
from leadsieve.functions.expressions import project, aggregate_by
from leadsieve.models.selection import Model, load_model
from leadsieve.operators.activity import task_rollup
from leadsieve.operators.cleaning import clean_leads
from leadsieve.operators.features import feature_table, prepare_model_inputs
from leadsieve.operators.fitted_scorecard import FittedScorecard
from leadsieve.operators.lookups import filter_by_keys
from leadsieve.operators.master import lead_master
from leadsieve.operators.splitting import IS_TRAIN, stratified_split, training_labels
from leadsieve.runtime import checkpoint
from leadsieve.sources import files
from leadsieve.sources.tables import create_local_table, read_table, write_table
from leadsieve.streaming.batches import process_available

SCORED_SCHEMA = (
    "lead_id string, priority_score double, priority_percentile double, priority_bucket string, "
    "recommended_action string, model_probability double"
)


@dataclass(frozen=True)
class FrozenScoring:
    """Snapshot of the reference data, scorecard and model needed to score a lead."""

    task_activity: DataFrame
    users: DataFrame
    as_of: datetime.date | None
    scorecard: FittedScorecard
    model: Model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FrozenScoring":
        """Load the artifacts written by :func:`save_scoring_artifacts`."""
        marker = files.read_marker(spark, _marker_path(folder))
        if marker is None:
            raise MissingInputError(f"Missing input: no frozen scoring in {folder}")
        return cls(
            read_table(spark, f"{folder}/task_activity"),
            read_table(spark, f"{folder}/users"),
            marker["as_of"] and datetime.date.fromisoformat(marker["as_of"]),
            FittedScorecard.load(spark, f"{folder}/scorecard"),
            load_model(spark, f"{folder}/model"),
        )

    def score(self, leads_df: DataFrame) -> DataFrame:
        """Compute priority scores and model probabilities for raw leads."""
        activity_df = filter_by_keys(
            self.task_activity, project(leads_df, lead_id="id")
        )
        predictions_df = self.model.predict(
            _build_features(leads_df, activity_df, self.users, self.as_of)
        )
        checkpointed_df = checkpoint(
            project(predictions_df, LEAD_ID, *FEATURES, model_probability="probability")
        )
        return project(
            self.scorecard.apply(checkpointed_df),
            LEAD_ID,
            *PRIORITY_COLUMNS,
            "model_probability",
        )


def save_scoring_artifacts(
    leads_df: DataFrame,
    tasks_df: DataFrame,
    users_df: DataFrame,
    model: Model,
    folder: str,
) -> None:
    """Fit the scorecard on the training split of the raw leads, and save it with the model and reference data."""
    spark = leads_df.sparkSession
    activity_df = write_table(task_rollup(tasks_df), f"{folder}/task_activity")
    as_of = (
        aggregate_by(clean_leads(leads_df), day="max(lead_created_date)").first().day
    )
    train_df = stratified_split(training_labels(leads_df)).filter(IS_TRAIN)
    features_df = _build_features(
        leads_df, activity_df, write_table(users_df, f"{folder}/users"), as_of
    )
    FittedScorecard.fit(checkpoint(features_df.join(train_df, LEAD_ID))).save(
        f"{folder}/scorecard"
    )
    model.save(spark, f"{folder}/model")
    files.write_marker(
        spark, _marker_path(folder), {"as_of": as_of and as_of.isoformat()}
    )


def score_lead_stream(
    leads_df: DataFrame, artifacts_dir: str, folder: str
) -> DataFrame:
    """Score a stream of raw leads, append the results to the table in ``folder``, and return that table.

    Each micro-batch overwrites its own partition, so replaying a batch after a restart is idempotent.
    """
    spark = leads_df.sparkSession
    table_path = f"{folder}/scored_leads"
    scorer = FrozenScoring.load(spark, artifacts_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(scorer.score(batch_df), f"{table_path}/batch={batch_id}")

    process_available(leads_df, folder, write_batch)
    if not files.exists(spark, table_path):
        return create_local_table(spark, [], SCORED_SCHEMA)
    return spark.read.schema(SCORED_SCHEMA).parquet(table_path).drop("batch")


def _marker_path(folder: str) -> str:
    """Return the path of the completion marker.

    The marker is written last, inside the table that is overwritten first, so a partial snapshot is never loaded.
    """
    return f"{folder}/task_activity/_frozen.json"


def _build_features(
    leads_df: DataFrame,
    activity_df: DataFrame,
    users_df: DataFrame,
    as_of: datetime.date | None,
) -> DataFrame:
    return prepare_model_inputs(
        feature_table(lead_master(leads_df, activity_df, users_df, as_of=as_of))
    )
