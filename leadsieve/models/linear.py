"""Score and explain leads with a logistic model stored as a table of terms that includes its preprocessing."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leadsieve.columns import LEAD_ID
from leadsieve.errors import UnusableModelError
from leadsieve.functions.expressions import (
    function_call,
    with_columns,
    literal,
    project,
    quoted,
    named_struct,
    aggregate_by,
)
from leadsieve.functions.schema import text_columns
from leadsieve.models.preprocessing import count_categories
from leadsieve.models.terms import TERM_SCHEMA, Contributions, Term
from leadsieve.operators.long_form import slot_to_name
from leadsieve.operators.reasons import feature_display_name, with_reason_columns
from leadsieve.runtime import checkpoint_measured
from leadsieve.sources.tables import create_local_table, write_table

INTERCEPT = "intercept"

# Models are held in driver memory, as in MLlib. A model with more terms than this is rejected, never truncated.
MAX_TERMS = 2_000_000

# Importances that are equal when rounded to this many decimals are treated as ties.
IMPORTANCE_DECIMALS = 9

CONTRIBUTIONS_TYPE = (
    "array<struct<feature: string, contribution: double, shapley_value: double>>"
)


@dataclass(frozen=True)
class LinearModel:
    """A logistic model whose ``terms`` are summed in the order given."""

    terms: tuple[Term, ...]

    @classmethod
    def from_table(cls, terms_df: DataFrame) -> "LinearModel":
        """Load and validate a table of terms."""
        if missing_columns := [
            field for field in Term._fields if field not in terms_df.columns
        ]:
            raise UnusableModelError(
                f"The model lacks the columns {', '.join(missing_columns)}"
            )
        terms = [
            Term(*row)
            for row in project(terms_df, *Term._fields).limit(MAX_TERMS + 1).collect()
        ]
        if not 0 < len(terms) <= MAX_TERMS:
            raise UnusableModelError(
                f"A model must have between 1 and {MAX_TERMS} terms"
            )
        for term in terms:
            numeric_values = (
                term.fill_value,
                term.center,
                term.spread,
                term.coefficient,
            )
            if None in (term.term, term.feature, *numeric_values) or not all(
                map(math.isfinite, numeric_values)
            ):
                raise UnusableModelError(
                    f"The model's term {term.term!r} is incomplete"
                )
        return cls(tuple(sorted(terms, key=lambda term: term.term)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the model at ``path``."""
        write_table(
            create_local_table(spark, self.terms, TERM_SCHEMA).coalesce(1), path
        )

    def weights(self) -> dict[str, float]:
        """Return the signed coefficient of every term except the intercept."""
        return {
            term.term: term.coefficient for term in self.terms if term.term != INTERCEPT
        }

    def predict(
        self, df: DataFrame, key_columns: Sequence[str] = (LEAD_ID,)
    ) -> DataFrame:
        """Add the ``logit`` and ``probability`` columns."""
        return Contributions(self.terms, df, key_columns).predicted()

    def explain(self, df: DataFrame) -> DataFrame:
        """Add the columns from :meth:`predict`, plus the top three reasons and a summary."""
        contributions = Contributions(self.terms, df, [LEAD_ID])
        return with_reason_columns(
            contributions.predicted(_reasons=contributions.strongest_reasons())
        )

    def shapley_values(self, df: DataFrame) -> DataFrame:
        """Return the contribution and Shapley value (its deviation from the mean over ``df``) per lead and feature."""
        contributions = Contributions(self.terms, df, [LEAD_ID])
        columns = {
            feature: f"_share_{index}"
            for index, feature in enumerate(contributions.by_feature)
        }
        wide_df, means = checkpoint_measured(
            project(
                contributions.rows,
                LEAD_ID,
                **dict(zip(columns.values(), contributions.by_feature.values())),
            ),
            **{column: f"avg({column})" for column in columns.values()},
        )
        contribution_structs = (
            named_struct(
                feature=literal(feature),
                contribution=column,
                shapley_value=f"{column} - {literal(means[column])}",
            )
            for feature, column in columns.items()
            if feature != INTERCEPT
        )
        return wide_df.selectExpr(
            LEAD_ID,
            f"inline(CAST({function_call('array', contribution_structs)} AS {CONTRIBUTIONS_TYPE}))",
        )

    def importance(self, df: DataFrame) -> DataFrame:
        """Return the mean absolute contribution of each non-intercept term over ``df``, which should be materialized.

        An indicator has only three possible contributions (set, unset, null), so category counts are sufficient.
        """
        terms = [term for term in self.terms if term.term != INTERCEPT]
        string_columns = sorted(
            {term.feature for term in terms}.intersection(text_columns(df))
        )
        lead_count, baseline_means = _compute_baseline_mean_contributions(
            terms, df, string_columns
        )
        terms_df = create_local_table(
            df.sparkSession,
            [
                (
                    term.term,
                    term.feature,
                    term.category,
                    feature_display_name(term.feature),
                    mean,
                    term.at(1),
                    term.at(0),
                )
                for term, mean in zip(terms, baseline_means, strict=True)
            ],
            "term string, feature string, value string, friendly_feature string, mean double, set double, unset double",
        )
        counts_df = with_columns(
            count_categories(df, string_columns), feature=slot_to_name(string_columns)
        )
        importance_df = project(
            terms_df.join(counts_df, ["feature", "value"], "left"),
            "term",
            "friendly_feature",
            mean_abs_contribution=f"mean + (abs(set) - abs(unset)) * coalesce(n, 0) / {lead_count}",
        )
        # There is one row per term, so MAX_TERMS bounds the size of this unpartitioned window.
        order_by = f"round(mean_abs_contribution, {IMPORTANCE_DECIMALS}) DESC, term"
        return with_columns(
            importance_df, place=f"row_number() OVER (ORDER BY {order_by})"
        )


def _compute_baseline_mean_contributions(
    terms: Sequence[Term], df: DataFrame, string_columns: Sequence[str]
) -> tuple[int, list[float | None]]:
    """Return the lead count and each term's mean absolute contribution, assuming no lead matches any term's category."""
    numeric_columns = set(df.columns).difference(string_columns)
    numeric_terms = [term for term in terms if term.feature in numeric_columns]
    stats = aggregate_by(
        df,
        leads="greatest(count(*), 1)",
        nulls=function_call(
            "array", (f"count_if({quoted(name)} IS NULL)" for name in string_columns)
        ),
        means=function_call(
            "array", (f"avg(abs({term.of_column()}))" for term in numeric_terms)
        ),
    ).first()
    null_counts = dict(zip(string_columns, stats.nulls, strict=True))
    numeric_means = dict(zip(numeric_terms, stats.means, strict=True))

    def compute_baseline_mean(term: Term) -> float:
        null_fraction = null_counts.get(term.feature, stats.leads) / stats.leads
        return null_fraction * abs(term.at(term.fill_value)) + (
            1 - null_fraction
        ) * abs(term.at(0))

    return stats.leads, [
        numeric_means[term] if term in numeric_means else compute_baseline_mean(term)
        for term in terms
    ]
