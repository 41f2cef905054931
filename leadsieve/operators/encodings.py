"""Target encoding: represent each category by the smoothed conversion rate of its leads."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from leadsieve.functions.expressions import with_columns, literal, project, aggregate_by
from leadsieve.operators.long_form import slot_to_name, name_to_slot, unpivot_strings
from leadsieve.operators.lookups import lookup_expressions
from leadsieve.runtime import checkpoint_measured

# Pseudo-count: each category is shrunk towards the overall rate as if it had this many extra leads at that rate.
SMOOTHING = 50


@dataclass(frozen=True)
class TargetEncoding:
    """Fitted target encoder.

    ``table`` has one row (feature, category, n, positives, prior, rate) per category with labelled leads.
    """

    table: DataFrame
    features: tuple[str, ...]
    prior: float | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label_col: str,
        smoothing: int = SMOOTHING,
    ) -> "TargetEncoding":
        """Fit the rates for all ``features`` in a single pass. Rows with a null label are excluded."""
        long_df = unpivot_strings(
            df.filter(f"{label_col} IS NOT NULL"), features, label_col
        )
        counts, metrics = checkpoint_measured(
            aggregate_by(
                long_df, "slot", "value", n="count(*)", positives=f"sum({label_col})"
            ),
            prior="sum(positives) / sum(n)",
        )
        table = project(
            counts.filter("value IS NOT NULL"),
            feature=slot_to_name(features),
            category="value",
            n="n",
            positives="positives",
            prior=f"double({literal(metrics['prior'])})",
            rate=f"(positives + {smoothing} * prior) / (n + {smoothing})",
        )
        return cls(table, tuple(features), metrics["prior"])

    def apply(
        self, df: DataFrame, output_cols: Sequence[str], row_key: Sequence[str]
    ) -> DataFrame:
        """Add an encoded column for each feature. Null and unseen categories fall back to the prior."""
        rates = project(
            self.table,
            slot=name_to_slot("feature", self.features),
            value="category",
            result="rate",
        )
        encoded_df = lookup_expressions(
            df, rates, dict(zip(output_cols, self.features, strict=True)), row_key
        )
        return with_columns(
            encoded_df,
            **{
                name: f"coalesce({name}, {literal(self.prior)})" for name in output_cols
            },
        )
