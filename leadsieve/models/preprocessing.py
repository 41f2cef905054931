"""Preprocessing fitted on training leads: null imputation, standardization and one-hot encoding.

MLlib's ``Imputer`` approximates the median and its ``StandardScaler`` divides by the sample standard deviation. This
module derives both the exact median and the population standard deviation from one table of value counts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from leadsieve.columns import CATEGORICAL_FEATURES, LEAD_ID, NUMERIC_FEATURES
from leadsieve.functions.expressions import (
    with_columns,
    literal,
    explode_structs,
    project,
    named_struct,
    aggregate_by,
)
from leadsieve.functions.numeric import safe_divide
from leadsieve.operators.cleaning import union_all
from leadsieve.operators.distributions import Distribution
from leadsieve.operators.long_form import create_slot_table, unpivot_strings
from leadsieve.operators.lookups import lookup_expressions
from leadsieve.runtime import checkpoint

FillValues = Mapping[str, float | str | None]


@dataclass(frozen=True)
class FeatureSet:
    """The numeric and categorical input columns of a model."""

    numbers: Sequence[str] = NUMERIC_FEATURES
    categories: Sequence[str] = CATEGORICAL_FEATURES


def number_term(feature: str) -> str:
    return f"num__{feature}"


def category_term_name(feature: str, category: str = "") -> str:
    return f"cat__{feature}_{category}"


def count_categories(
    train_df: DataFrame, categorical_columns: Sequence[str]
) -> DataFrame:
    """Count each non-null value of each categorical column, returning (slot, value, n) rows."""
    return aggregate_by(
        unpivot_strings(train_df, categorical_columns).filter("value IS NOT NULL"),
        "slot",
        "value",
        n="count(*)",
    )


def compute_preprocessing_statistics(
    train_df: DataFrame, features: FeatureSet, row_count: int, counts_df: DataFrame
) -> DataFrame:
    """Return one row of statistics per feature, given a materialized training table and its :func:`count_categories` output.

    Numeric features are imputed with the median, then centered and divided by the standard deviation (1 if constant).
    Categorical features are imputed with the most frequent value.
    """
    mean_offset = safe_divide("deviation", str(row_count))
    numeric_stats_df = project(
        Distribution.of(train_df, features.numbers).describe(),
        feature="column_name",
        fill_number="coalesce(median, 0D)",
        center=f"fill_number + {mean_offset}",
        spread=f"IF(min_value < max_value, sqrt(squared_deviation / {row_count} - pow({mean_offset}, 2)), 1D)",
    )
    modes_df = aggregate_by(
        counts_df, "slot", fill="min_by(value, struct(-n, value))", size="count(*)"
    )
    categorical_stats_df = project(
        create_slot_table(train_df.sparkSession, features.categories).join(
            modes_df, "slot", "left"
        ),
        feature="column_name",
        fill_category="fill",
        category_count="coalesce(size, 0)",
    )
    return union_all([numeric_stats_df, categorical_stats_df])


@dataclass(frozen=True)
class Preprocessing:
    """Fitted per-feature statistics, and the training category counts as a (slot, value, n) table."""

    features: FeatureSet
    statistics: Mapping[str, Row]
    categories: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: FeatureSet, row_count: int
    ) -> "Preprocessing":
        counts_df = checkpoint(count_categories(train_df, features.categories))
        statistics = {
            row.feature: row
            for row in compute_preprocessing_statistics(
                train_df, features, row_count, counts_df
            ).collect()
        }
        return cls(features, statistics, counts_df)

    @property
    def term_count(self) -> int:
        """The number of terms: one per numeric feature, plus one indicator per training category."""
        indicator_count = sum(
            self.statistics[feature].category_count
            for feature in self.features.categories
        )
        return len(self.features.numbers) + indicator_count

    @property
    def fills(self) -> FillValues:
        return {
            **{
                feature: self.statistics[feature].fill_number
                for feature in self.features.numbers
            },
            **{
                feature: self.statistics[feature].fill_category
                for feature in self.features.categories
            },
        }

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute the nulls in each feature with its fill value."""
        return with_columns(
            df,
            **{
                name: f"coalesce({name}, {literal(fill_value)})"
                for name, fill_value in self.fills.items()
            },
        )

    def standardized(self, feature: str) -> str:
        """Return a SQL expression that standardizes an already imputed numeric feature."""
        feature_stats = self.statistics[feature]
        return f"({feature} - {literal(feature_stats.center)}) / {literal(feature_stats.spread)}"

    def encode(self, df: DataFrame) -> DataFrame:
        """Return the sparse model input as (lead_id, term, value) rows. Categories unseen in training produce no row."""
        indicator_columns = {
            f"_{feature}_seen": feature for feature in self.features.categories
        }
        flagged_df = lookup_expressions(
            self.fill(df),
            with_columns(self.categories, result="1D"),
            indicator_columns,
            [LEAD_ID],
        )
        term_structs = [
            *(
                named_struct(
                    term=literal(number_term(name)), value=self.standardized(name)
                )
                for name in self.features.numbers
            ),
            *(
                named_struct(
                    term=f"{literal(category_term_name(name))} || {name}",
                    value=indicator,
                )
                for indicator, name in indicator_columns.items()
            ),
        ]
        return flagged_df.selectExpr(LEAD_ID, explode_structs(term_structs)).filter(
            "value IS NOT NULL"
        )
