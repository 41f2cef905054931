"""Significance testing and target encoding for features with rare categories, such as individual owners.

A single rare category has too few leads to test, so they are tested jointly: under the null hypothesis, Pearson's
chi-squared statistic over their conversion rates is roughly the number of categories. A feature that significantly
exceeds this is passed to tree models as one numeric input, the lift of each lead's category, so that a single split
can separate many categories at once.

The lifts are cross-fitted. Each training lead gets the out-of-fold lift, so its own label never leaks into its inputs
and trees do not overestimate the feature's predictive power. Splitting on the raw categories would let every node
choose its own grouping of them, which mostly overfits to noise.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from leadsieve.columns import LABEL, LEAD_ID
from leadsieve.functions.expressions import (
    function_call,
    with_columns,
    literal,
    project,
    named_struct,
    aggregate_by,
)
from leadsieve.functions.numeric import constant_array, total
from leadsieve.models.training_set import TrainingSet
from leadsieve.operators.long_form import slot_to_name, unpivot_strings
from leadsieve.operators.ordering import top_n_per_group

# To be significant, the chi-squared statistic must exceed its expected value by this many standard errors.
SPREAD_STANDARD_ERRORS = 4

NUM_FOLDS = 5
FOLD_EXPR = f"int(pmod(xxhash64('fold', {LEAD_ID}), {NUM_FOLDS}))"

# Additive smoothing: each lift is shrunk as if its category had this many extra leads converting at the overall rate.
SMOOTHING_LEADS = 50

# A model stores lifts for at most this many of a feature's most frequent categories. All others get a lift of 0.
MAX_LIFTS = 10_000


class Lifts(NamedTuple):
    """Each category's conversion rate minus the overall rate: one value per held-out fold, then one over all folds."""

    categories: Sequence[str]
    values: Sequence[Sequence[float]]

    def of(self, place: str, is_training: bool) -> str:
        """Return a SQL expression for the lift of the category at index ``place``, or 0 if it is out of range."""
        lifts_array = constant_array(
            [repr(lift) for fold_lifts in self.values for lift in fold_lifts], "double"
        )
        return f"coalesce(get({lifts_array}, int({place}) * {NUM_FOLDS + 1} + {FOLD_EXPR if is_training else NUM_FOLDS}), 0D)"


def compute_rare_category_effects(
    training_set: TrainingSet, rare_threshold: int
) -> DataFrame:
    """Return category counts and a chi-squared test of the rare categories for each categorical feature with values.

    Rare categories have fewer than ``rare_threshold`` leads each, and need twice that many in total to be significant.
    """
    feature_names = training_set.preprocessing.features.categories
    overall_rate = literal(training_set.positives / training_set.size)
    rates_df = _aggregate_by_category(training_set, feature_names, rate=f"avg({LABEL})")
    feature_stats_df = aggregate_by(
        with_columns(
            rates_df,
            feature=slot_to_name(feature_names),
            is_rare=f"n < {rare_threshold}",
        ),
        "feature",
        category_count="count(*)",
        rare_count="count_if(is_rare)",
        rare_leads="sum(IF(is_rare, n, 0))",
        chi_squared=f"sum(IF(is_rare, n * pow(rate - {overall_rate}, 2), 0)) / {overall_rate} / (1 - {overall_rate})",
    )
    is_significant = f"rare_leads >= {2 * rare_threshold} AND chi_squared > rare_count + {SPREAD_STANDARD_ERRORS} * sqrt(2 * rare_count)"
    return with_columns(
        feature_stats_df,
        spread_ratio="try_divide(chi_squared, rare_count)",
        is_telling=is_significant,
    )


def compute_significant_lifts(
    training_set: TrainingSet, rare_threshold: int
) -> dict[str, Lifts]:
    """Return the lifts of each feature whose rare categories pass the test in :func:`compute_rare_category_effects`."""
    feature_names = sorted(
        row.feature
        for row in compute_rare_category_effects(training_set, rare_threshold)
        .filter("is_telling")
        .collect()
    )
    if not feature_names:
        return {}
    label_exprs = [
        f"IF(_fold = {fold}, NULL, {LABEL})" for fold in range(NUM_FOLDS + 1)
    ]
    overall_rates = (
        with_columns(training_set.rows, _fold=FOLD_EXPR)
        .selectExpr(*(f"coalesce(avg({label_expr}), 0)" for label_expr in label_exprs))
        .first()
    )
    lift_exprs = (
        f"({total(label_expr)} - {literal(rate)} * count({label_expr})) / (count({label_expr}) + {SMOOTHING_LEADS})"
        for label_expr, rate in zip(label_exprs, overall_rates, strict=True)
    )
    lifts_df = _aggregate_by_category(
        training_set, feature_names, lifts=function_call("array", lift_exprs)
    )
    top_categories_df = top_n_per_group(
        lifts_df, ["slot"], "n DESC, value", MAX_LIFTS, "place"
    )
    entries_df = aggregate_by(
        top_categories_df,
        "slot",
        entries=f"sort_array(collect_list({named_struct(value='value', lifts='lifts')}))",
    )
    rows = project(
        entries_df, "slot", categories="entries.value", lifts="entries.lifts"
    ).collect()
    return {feature_names[slot]: Lifts(*fields) for slot, *fields in sorted(rows)}


def _aggregate_by_category(
    training_set: TrainingSet, feature_names: Sequence[str], **aggregations: str
) -> DataFrame:
    unpivoted_df = unpivot_strings(
        with_columns(training_set.rows, _fold=FOLD_EXPR), feature_names, LABEL, "_fold"
    )
    return aggregate_by(
        unpivoted_df.filter("value IS NOT NULL"),
        "slot",
        "value",
        n="count(*)",
        **aggregations,
    )
