"""Linear model terms and their contributions to each lead's logit.

A term contributes ``coefficient * (x - center) / spread``. For a numeric feature, x is the lead's value. For a
categorical feature, x is 1 if the value matches the term's category and 0 otherwise. If the value is null or the
feature is not a column, as with the intercept, x is the term's fill value.

One-hot indicators are never materialized per lead. The terms of a categorical feature are pre-aggregated into one
outcome per category, so scoring a lead takes one lookup per feature regardless of cardinality (e.g. of lead owners).
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from leadsieve.functions.expressions import (
    function_call,
    with_columns,
    literal,
    quoted,
    named_struct,
)
from leadsieve.functions.numeric import sigmoid
from leadsieve.functions.schema import existing_columns, text_columns
from leadsieve.operators.lookups import lookup_expressions
from leadsieve.operators.reasons import (
    REASON_COUNT,
    format_category_reason,
    format_numeric_reason,
)
from leadsieve.sources.tables import create_local_table

TERM_SCHEMA = "term string, feature string, category string, fill_value double, center double, spread double, coefficient double"
REASON_TYPE = "struct<weakness: double, term: string, text: string>"
OUTCOME_TYPE = f"struct<contribution: double, reasons: array<{REASON_TYPE}>>"

# Excluded from score reasons: who owns a lead is not a reason to contact it.
UNEXPLAINED_FEATURES = ("lead_owner_id",)


class Term(NamedTuple):
    """One row of a saved linear model."""

    term: str
    feature: str
    category: str | None = None
    fill_value: float = 0.0
    center: float = 0.0
    spread: float = 1.0
    coefficient: float = 0.0

    def at(self, x: float) -> float:
        """Return the contribution for input value ``x``. A spread of 0 is treated as 1."""
        return self.coefficient * (x - self.center) / (self.spread or 1.0)

    def of_column(self) -> str:
        """Return a SQL expression for the contribution of a numeric column."""
        x = f"coalesce(double({quoted(self.feature)}), {literal(self.fill_value)})"
        return f"({literal(self.coefficient)} * ({x} - {literal(self.center)}) / {literal(self.spread or 1.0)})"


class Contributions:
    """Model terms bound to a DataFrame's columns. ``by_feature`` holds SQL expressions to evaluate on ``self.rows``."""

    def __init__(self, terms: Sequence[Term], rows: DataFrame, row_key: Sequence[str]):
        terms_by_feature = _group_terms(terms, "feature")
        categorical_cols = [
            name for name in text_columns(rows) if name in terms_by_feature
        ]
        numeric_cols = [
            name
            for name in existing_columns(rows, terms_by_feature)
            if name not in categorical_cols
        ]
        self._outcomes = {
            name: f"_outcome_{slot}" for slot, name in enumerate(categorical_cols)
        }
        self._numeric_terms = [
            term for name in numeric_cols for term in terms_by_feature[name]
        ]
        self.rows = self._with_outcomes(
            rows,
            {name: _Indicators(terms_by_feature[name]) for name in categorical_cols},
            row_key,
        )
        self.by_feature = (
            {
                name: literal(math.fsum(term.at(term.fill_value) for term in group))
                for name, group in terms_by_feature.items()
            }
            | {
                name: " + ".join(term.of_column() for term in terms_by_feature[name])
                for name in numeric_cols
            }
            | {
                name: f"{outcome_col}.contribution"
                for name, outcome_col in self._outcomes.items()
            }
        )

    def predicted(self, **extra_columns: str) -> DataFrame:
        """Return the DataFrame with ``logit``, ``probability`` and any extra columns added."""
        logits_df = with_columns(
            self.rows, logit=" + ".join(self.by_feature.values()), **extra_columns
        )
        return with_columns(logits_df, probability=sigmoid("logit")).drop(
            *self._outcomes.values()
        )

    def strongest_reasons(self) -> str:
        """Return SQL for the reason texts of the largest signed contributions. Indicators count only when positive."""
        numeric_reasons = f"CAST({function_call('array', map(_numeric_reason_sql, self._numeric_terms))} AS array<{REASON_TYPE}>)"
        category_reasons = (
            f"{outcome_col}.reasons"
            for name, outcome_col in self._outcomes.items()
            if name not in UNEXPLAINED_FEATURES
        )
        return f"slice(sort_array({function_call('concat', [numeric_reasons, *category_reasons])}), 1, {REASON_COUNT}).text"

    def _with_outcomes(
        self,
        rows: DataFrame,
        indicators_by_feature: Mapping[str, "_Indicators"],
        row_key: Sequence[str],
    ) -> DataFrame:
        if not indicators_by_feature:
            return rows
        lookup_rows = [
            (slot, value, indicators.when(value))
            for slot, indicators in enumerate(indicators_by_feature.values())
            for value in indicators.categories
        ]
        lookup_df = create_local_table(
            rows.sparkSession,
            lookup_rows,
            f"slot int, value string, result {OUTCOME_TYPE}",
        )
        joined_df = lookup_expressions(
            rows,
            lookup_df,
            {outcome_col: quoted(name) for name, outcome_col in self._outcomes.items()},
            row_key,
        )
        fallback_exprs = {
            self._outcomes[
                name
            ]: f"IF({quoted(name)} IS NULL, {indicators.when_null().sql()}, {indicators.when(None).sql()})"
            for name, indicators in indicators_by_feature.items()
        }
        return with_columns(
            joined_df,
            **{
                outcome_col: f"coalesce({outcome_col}, {sql})"
                for outcome_col, sql in fallback_exprs.items()
            },
        )


class _Reason(NamedTuple):
    """A score reason. ``weakness`` is the negated contribution, so the largest contribution sorts first."""

    weakness: float
    term: str
    text: str


class _CategoryOutcome(NamedTuple):
    """The total contribution and top reasons for one value of a categorical feature."""

    contribution: float
    reasons: list[_Reason]

    def sql(self) -> str:
        reasons = function_call(
            "array",
            (function_call("struct", map(literal, reason)) for reason in self.reasons),
        )
        return (
            f"CAST(struct({literal(self.contribution)}, {reasons}) AS {OUTCOME_TYPE})"
        )


class _Indicators:
    """The one-hot indicator terms of one categorical feature."""

    def __init__(self, terms: Sequence[Term]):
        self._terms = terms
        self._by_category = _group_terms(terms, "category")
        self.categories = [
            category for category in self._by_category if category is not None
        ]
        self._all_off = math.fsum(term.at(0) for term in terms)
        # A centered indicator contributes even when it is 0. Activating a category removes at most its own
        # reasons from this list, so keeping twice REASON_COUNT is enough.
        reasons_per_category = (
            _get_top_positive_reasons((term, 0) for term in group)
            for group in self._by_category.values()
        )
        self._reasons_off = sorted(
            reason for reasons in reasons_per_category for reason in reasons
        )[: 2 * REASON_COUNT]

    def when_null(self) -> _CategoryOutcome:
        term_values = [(term, term.fill_value) for term in self._terms]
        return _CategoryOutcome(
            math.fsum(term.at(x) for term, x in term_values),
            _get_top_positive_reasons(term_values),
        )

    def when(self, category: str | None) -> _CategoryOutcome:
        """Return the outcome for a category. Pass None for a category that the model has not seen."""
        active_terms = self._by_category[category] if category is not None else []
        inactive_reasons = [
            reason
            for reason in self._reasons_off
            if all(reason.term != term.term for term in active_terms)
        ]
        return _CategoryOutcome(
            math.fsum(
                [self._all_off, *(term.at(1) - term.at(0) for term in active_terms)]
            ),
            sorted(
                _get_top_positive_reasons((term, 1) for term in active_terms)
                + inactive_reasons
            )[:REASON_COUNT],
        )


def _group_terms(terms: Iterable[Term], field: str) -> dict[str | None, list[Term]]:
    groups: dict[str | None, list[Term]] = {}
    for term in terms:
        groups.setdefault(getattr(term, field), []).append(term)
    return groups


def _get_top_positive_reasons(
    term_values: Iterable[tuple[Term, float]],
) -> list[_Reason]:
    """Return reasons for the indicators with the largest positive contributions at the given values."""
    reasons = (
        _Reason(
            -term.at(x),
            term.term,
            format_category_reason(term.feature, term.category or ""),
        )
        for term, x in term_values
        if term.at(x) > 0
    )
    return sorted(reasons)[:REASON_COUNT]


def _numeric_reason_sql(term: Term) -> str:
    positive_text, negative_text = (
        literal(format_numeric_reason(term.feature, is_positive))
        for is_positive in (True, False)
    )
    contribution = term.of_column()
    text_expr = f"IF({contribution} >= 0, {positive_text}, {negative_text})"
    return named_struct(
        weakness=f"-{contribution}", term=literal(term.term), text=text_expr
    )
