"""The context scorecard, with rates and distributions fitted on training leads only.

A value's strength is its empirical CDF: the fraction of training values less than or equal to it. Null is treated
as the training minimum, and a column with no training values is treated as containing a single 0. A lead's score
is therefore independent of other leads outside the training set, so the scorecard can be evaluated on a holdout
set and applied to new leads as they arrive.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leadsieve.columns import CONTEXT_FEATURES, LABEL, LEAD_ID
from leadsieve.errors import MissingInputError
from leadsieve.functions.expressions import with_columns, project
from leadsieve.operators.cleaning import union_all
from leadsieve.operators.distributions import Distribution
from leadsieve.operators.encodings import TargetEncoding
from leadsieve.operators.frozen_distributions import FrozenDistribution, Grid
from leadsieve.operators.long_form import create_slot_table, slot_to_name
from leadsieve.operators.ordering import RANK_COLUMNS, rank_rows
from leadsieve.operators.scorecards import CONTEXT_INPUTS, RATE_COLUMNS
from leadsieve.operators.splitting import IS_TRAIN
from leadsieve.operators.weights import (
    CONTEXT_SCORECARD,
    URGENCY_WEIGHTS,
    strength,
    with_bucket_and_action,
)
from leadsieve.runtime import checkpoint
from leadsieve.sources import files
from leadsieve.sources.tables import read_table, write_table

INPUT_COLUMNS = tuple(CONTEXT_INPUTS)
PERCENTILE_COLUMNS = tuple(CONTEXT_INPUTS.values())


@dataclass(frozen=True)
class FittedScorecard:
    """A fitted scorecard that can be saved and applied to new leads."""

    encoding: TargetEncoding
    inputs: FrozenDistribution
    scores: FrozenDistribution

    @classmethod
    def fit(cls, train_df: DataFrame) -> "FittedScorecard":
        """Fit the scorecard on a materialized feature table with a ``label`` column."""
        encoding = TargetEncoding.fit(train_df, CONTEXT_FEATURES, LABEL)
        encoded_df = encoding.apply(train_df, RATE_COLUMNS, [LEAD_ID])
        input_distribution = FrozenDistribution.of(encoded_df, INPUT_COLUMNS)
        scored_df = _apply_weights(
            input_distribution.attach(encoded_df, PERCENTILE_COLUMNS, [LEAD_ID])
        )
        return cls(
            encoding,
            input_distribution,
            FrozenDistribution.of(scored_df, ["priority_score"]),
        )

    def apply(self, features_df: DataFrame) -> DataFrame:
        """Add scores, percentile, bucket and action to any materialized lead feature table."""
        encoded_df = self.encoding.apply(features_df, RATE_COLUMNS, [LEAD_ID])
        scored_df = checkpoint(
            _apply_weights(
                self.inputs.attach(encoded_df, PERCENTILE_COLUMNS, [LEAD_ID])
            )
        )
        return with_bucket_and_action(
            self.scores.attach(scored_df, ["priority_percentile"], [LEAD_ID])
        )

    def save(self, path: str) -> None:
        """Save the scorecard to ``path``, overwriting any existing one."""
        write_table(self.encoding.table, f"{path}/encodings")
        write_table(self.inputs.steps, f"{path}/inputs")
        write_table(self.scores.steps, f"{path}/scores")
        metadata = {
            "prior": self.encoding.prior,
            "inputs": self.inputs.grids,
            "scores": self.scores.grids,
        }
        files.write_marker(
            self.encoding.table.sparkSession, _get_marker_path(path), metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedScorecard":
        metadata = files.read_marker(spark, _get_marker_path(path))
        if metadata is None:
            raise MissingInputError(f"Missing input: no fitted scorecard in {path}")

        def load_distribution(name: str) -> FrozenDistribution:
            grids = {column: Grid(*grid) for column, grid in metadata[name].items()}
            return FrozenDistribution(read_table(spark, f"{path}/{name}"), grids)

        encoding = TargetEncoding(
            read_table(spark, f"{path}/encodings"), CONTEXT_FEATURES, metadata["prior"]
        )
        return cls(encoding, load_distribution("inputs"), load_distribution("scores"))


def compute_holdout_scores(features_df: DataFrame) -> DataFrame:
    """Fit on the training split of a materialized feature table and score all of its leads in one step.

    Test values are included in the distributions with a count of 0, so no as-of join is needed.
    """
    encoding = TargetEncoding.fit(features_df.filter(IS_TRAIN), CONTEXT_FEATURES, LABEL)
    encoded_df = encoding.apply(features_df, RATE_COLUMNS, [LEAD_ID])
    distribution_df = Distribution.of(encoded_df, INPUT_COLUMNS, counted=IS_TRAIN).table
    # Duplicate the training minimum's entry under a null key, so nulls get the same percentile.
    value_expr = (
        "explode(IF(ties > 0 AND cum_count = ties, array(value, NULL), array(value)))"
    )
    input_distribution = Distribution(
        with_columns(distribution_df, value=value_expr), INPUT_COLUMNS
    )
    percentiles_df = input_distribution.attach(
        encoded_df, PERCENTILE_COLUMNS, _share("value", "cum_count", "n"), [LEAD_ID]
    )
    return _apply_weights(percentiles_df.fillna(1.0, list(PERCENTILE_COLUMNS)))


def with_holdout_priority(scored_df: DataFrame) -> DataFrame:
    """Add each score's percentile among the training scores, and the resulting bucket and action."""
    ranked_df = rank_rows(
        scored_df, "priority_score", [LEAD_ID], weights={"_trained": f"int({IS_TRAIN})"}
    )
    percentiles_df = with_columns(
        ranked_df,
        priority_percentile=_share(
            "priority_score", "_trained_through", "_trained_total"
        ),
    )
    return with_bucket_and_action(
        percentiles_df.drop(*RANK_COLUMNS, "_trained_through", "_trained_total")
    )


def compute_training_distributions(
    train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the cumulative count (``cum_count``) and column total (``n``) for each column and distinct value."""
    distribution_df = Distribution.of(train_df, columns).table
    # Anti-join against only each column's last entry, to avoid joining the whole distribution on slot.
    empty_columns_df = create_slot_table(train_df.sparkSession, columns).join(
        distribution_df.filter("cum_count = n"), "slot", "left_anti"
    )
    combined_df = union_all(
        [
            distribution_df,
            with_columns(empty_columns_df, value="0D", cum_count="1L", n="1L"),
        ]
    )
    return project(
        combined_df,
        feature=slot_to_name(columns),
        value="value",
        cum_count="cum_count",
        n="n",
    )


def _get_marker_path(path: str) -> str:
    """Return the path of the marker file.

    The marker is written last, inside the table that is overwritten first, so a partial save is never loaded.
    """
    return f"{path}/encodings/_scorecard.json"


def _share(value: str, cum_count: str, total: str) -> str:
    return f"coalesce(try_divide({cum_count}, {total}), IF({value} < 0, 0D, 1D))"


def _apply_weights(percentiles_df: DataFrame) -> DataFrame:
    strengths_df = with_columns(
        percentiles_df,
        **{
            strength(feature): f"1D - {strength(feature)}"
            for feature in URGENCY_WEIGHTS
        },
    )
    return CONTEXT_SCORECARD.weigh(strengths_df).drop(*RATE_COLUMNS)
