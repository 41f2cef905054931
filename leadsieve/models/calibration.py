"""Calibrate scorecard scores into conversion probabilities with an isotonic regression on the training labels."""

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession

from leadsieve.columns import LABEL
from leadsieve.errors import InputError, UnusableModelError
from leadsieve.functions.expressions import with_columns, aggregate_by
from leadsieve.functions.numeric import total
from leadsieve.functions.schema import require_columns
from leadsieve.operators.cleaning import union_all
from leadsieve.operators.weights import ACTIONS
from leadsieve.runtime import checkpoint
from leadsieve.sources import files
from leadsieve.sources.tables import create_local_table, write_table

SCORE_COLUMN = "priority_score"
PROBABILITY_COLUMN = "conversion_probability"

# Rates are repeatedly pooled means, so floating-point error can leave one just below a threshold that it should equal.
RATE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Calibration:
    """An isotonic regression that interpolates linearly between training scores and clamps outside their range."""

    regression: IsotonicRegressionModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Calibration":
        """Fit the calibration on ``priority_score`` and ``label``.

        Leads are aggregated by score first, so each distinct score is one weighted point. MLlib then pools each range
        of scores in its own task, and only the remaining steps are merged.
        """
        labeled_df = require_columns(
            train_df, [SCORE_COLUMN, LABEL], "The training table"
        ).dropna(subset=[SCORE_COLUMN, LABEL])
        rates_df = checkpoint(
            aggregate_by(
                labeled_df, SCORE_COLUMN, rate=f"avg({LABEL})", leads="count(*)"
            )
        )
        if rates_df.isEmpty():
            raise UnusableModelError("A calibration needs training leads")
        estimator = IsotonicRegression(
            featuresCol=SCORE_COLUMN,
            labelCol="rate",
            weightCol="leads",
            predictionCol=PROBABILITY_COLUMN,
        )
        return cls(estimator.fit(rates_df))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Calibration":
        return cls(
            IsotonicRegressionModel.load(
                files.require_exists(spark, f"{path}/_regression")
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the calibration at ``path``. The output can also be read as a table of its :attr:`steps`."""
        write_table(
            create_local_table(
                spark, self.steps, f"{SCORE_COLUMN} double, {PROBABILITY_COLUMN} double"
            ).coalesce(1),
            path,
        )
        self.regression.save(f"{path}/_regression")

    @property
    def steps(self) -> list[tuple[float, float]]:
        """The (score, rate) pairs for the lowest and highest training score of each rate, in ascending order."""
        return list(
            zip(
                self.regression.boundaries.tolist(),
                self.regression.predictions.tolist(),
                strict=True,
            )
        )

    def apply(self, scored_df: DataFrame) -> DataFrame:
        """Add the ``conversion_probability`` column without a shuffle."""
        calibrated_df = self.regression.transform(
            require_columns(scored_df, [SCORE_COLUMN], "The scored table").drop(
                PROBABILITY_COLUMN
            )
        )
        return with_columns(
            calibrated_df,
            **{
                PROBABILITY_COLUMN: f"IF({PROBABILITY_COLUMN} > 1, 1D, {PROBABILITY_COLUMN})"
            },
        )

    def lowest_score_reaching(self, probability: float) -> float | None:
        """Return the lowest training score whose rate is at least ``probability``, or None if there is none."""
        if not 0 <= probability <= 1:
            raise InputError(f"A chance lies between 0 and 1, unlike {probability}")
        return next(
            (
                score
                for score, rate in self.steps
                if rate >= probability - RATE_TOLERANCE
            ),
            None,
        )


def expected_conversions(calibrated_df: DataFrame) -> DataFrame:
    """Return the lead count, expected and actual conversions, and Brier score per priority bucket, including empty ones."""
    buckets_df = create_local_table(
        calibrated_df.sparkSession, zip(ACTIONS), "priority_bucket string"
    )
    return aggregate_by(
        union_all([calibrated_df, buckets_df]),
        "priority_bucket",
        leads=f"count({PROBABILITY_COLUMN})",
        expected_conversions=total(PROBABILITY_COLUMN),
        actual_conversions=total(LABEL),
        brier_score=f"avg(pow({PROBABILITY_COLUMN} - {LABEL}, 2))",
    )
