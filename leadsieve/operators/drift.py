"""Measure per-feature drift between a lead list and a model's training data.

Both sides are pre-aggregated to one count per feature and value before any shuffle, and the baseline is stored in
that form. Distances are exact: Kolmogorov-Smirnov for numeric features and total variation for categorical ones.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from leadsieve.errors import MissingInputError
from leadsieve.functions.expressions import (
    with_columns,
    literal,
    literal_list,
    project,
    aggregate_by,
)
from leadsieve.functions.numeric import total
from leadsieve.functions.schema import require_columns
from leadsieve.models.preprocessing import FeatureSet, Preprocessing
from leadsieve.operators.distributions import value_counts
from leadsieve.operators.long_form import create_slot_table, unpivot_strings
from leadsieve.operators.ordering import rank_rows
from leadsieve.settings import SINGLE_SORT_VALUES
from leadsieve.sources import files
from leadsieve.sources.tables import read_table, write_table

DRIFT_METRIC_TYPES = {
    "distance": "double",
    "outside_count": "bigint",
    "mean_shift": "double",
}

MARKER_FILE = "numbers/_baseline.json"


@dataclass(frozen=True)
class DriftBaseline:
    """Feature distributions of ``size`` training leads.

    ``numbers`` and ``categories`` have one row (slot, value, ties) per feature and value. ``centers`` and ``spreads``
    are the parameters a model uses to standardize each numeric feature.
    """

    features: FeatureSet
    size: int
    centers: list[float]
    spreads: list[float]
    numbers: DataFrame
    categories: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: FeatureSet = FeatureSet()
    ) -> "DriftBaseline":
        """Fit a baseline on a materialized table, imputing missing values the same way a model does."""
        row_count = train_df.count()
        preprocessing = Preprocessing.fit(train_df, features, row_count)
        feature_stats = [preprocessing.statistics[name] for name in features.numbers]
        scaling_params = [stats.center for stats in feature_stats], [
            stats.spread for stats in feature_stats
        ]
        return cls(
            features,
            row_count,
            *scaling_params,
            *_count_feature_values(preprocessing.fill(train_df), features),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DriftBaseline":
        marker = files.read_marker(spark, f"{path}/{MARKER_FILE}")
        if marker is None:
            raise MissingInputError(f"Missing input: no drift baseline in {path}")
        tables = {
            name: read_table(spark, f"{path}/{name}")
            for name in ("numbers", "categories")
        }
        return cls(FeatureSet(**marker.pop("features")), **marker, **tables)

    def save(self, path: str) -> None:
        """Overwrite the baseline at ``path``. The marker file is removed first and written last."""
        write_table(self.numbers, f"{path}/numbers")
        write_table(self.categories, f"{path}/categories")
        marker = {"size": self.size, "centers": self.centers, "spreads": self.spreads}
        files.write_marker(
            self.numbers.sparkSession,
            f"{path}/{MARKER_FILE}",
            {"features": asdict(self.features), **marker},
        )

    def compare(self, df: DataFrame) -> DataFrame:
        """Return one row per feature with its kind, both row counts, and the metrics in ``DRIFT_METRIC_TYPES``.

        ``df`` should be materialized and have no missing values. ``outside_count`` counts rows outside the baseline's
        range or with an unseen category. ``mean_shift`` is in units of the baseline's spread, and null for categorical
        features. All three metrics are null if either side is empty.
        """
        require_columns(
            df, (*self.features.numbers, *self.features.categories), "The list"
        )
        numeric_counts, category_counts = map(
            _align_counts,
            _count_feature_values(df, self.features),
            (self.numbers, self.categories),
        )
        row_count = df.count()

        def build_report(
            kind: str, feature_names: Sequence[str], metrics_df: DataFrame
        ) -> DataFrame:
            return project(
                create_slot_table(df.sparkSession, feature_names).join(
                    metrics_df, "slot", "left"
                ),
                feature="column_name",
                kind=literal(kind),
                list_count=f"{row_count}L",
                baseline_count=f"{self.size}L",
                **{
                    name: f"{dtype}({name if row_count and self.size else 'NULL'})"
                    for name, dtype in DRIFT_METRIC_TYPES.items()
                },
            )

        numeric_report = build_report(
            "number", self.features.numbers, self._number_drift(numeric_counts)
        )
        return numeric_report.union(
            build_report(
                "category",
                self.features.categories,
                self._category_drift(category_counts, row_count),
            )
        )

    def _number_drift(self, counts: DataFrame) -> DataFrame:
        weights = {"listed": "listed", "trained": "trained"}
        center, spread = (
            f"get(array({literal_list(params)}), slot)"
            for params in (self.centers, self.spreads)
        )
        return aggregate_by(
            rank_rows(
                counts,
                "value",
                within=["slot"],
                weights=weights,
                single_sort=SINGLE_SORT_VALUES,
            ),
            "slot",
            distance="max(abs(try_divide(listed_through, listed_total) - try_divide(trained_through, trained_total)))",
            outside_count="sum(IF(trained = 0 AND trained_through IN (0, trained_total), listed, 0))",
            mean_shift=f"sum(try_divide(listed, listed_total) * (value - {center}) / {spread})",
        )

    def _category_drift(self, counts: DataFrame, row_count: int) -> DataFrame:
        distance = f"sum(abs(try_divide(listed, {row_count}) - try_divide(trained, {self.size}))) / 2"
        metrics_df = aggregate_by(
            counts,
            "slot",
            distance=distance,
            outside_count="sum(IF(trained = 0, listed, 0))",
        )
        return with_columns(metrics_df, mean_shift="NULL")


def _count_feature_values(
    df: DataFrame, features: FeatureSet
) -> tuple[DataFrame, DataFrame]:
    category_counts = aggregate_by(
        unpivot_strings(df, features.categories), "slot", "value", ties="count(*)"
    )
    return value_counts(df, features.numbers), category_counts


def _align_counts(listed: DataFrame, trained: DataFrame) -> DataFrame:
    combined_df = with_columns(listed, listed="ties").unionByName(
        with_columns(trained, trained="ties"), allowMissingColumns=True
    )
    return aggregate_by(
        combined_df, "slot", "value", listed=total("listed"), trained=total("trained")
    )
