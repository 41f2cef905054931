"""Logistic regression on standardized numeric and one-hot encoded features, fitted by Newton's method at any scale.

Lead features are ill-conditioned: count features are collinear and share extreme outliers, and each set of one-hot
indicators sums to 1. MLlib's L-BFGS needs hundreds of passes over such data and still stops before converging, and its
Newton solver holds a dense matrix that limits it to a few thousand terms. We use :mod:`leadsieve.models.newton` instead.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from leadsieve.columns import LABEL, LEAD_ID
from leadsieve.errors import UnusableModelError
from leadsieve.functions.expressions import with_columns, project, named_struct
from leadsieve.models.linear import INTERCEPT, MAX_TERMS, LinearModel
from leadsieve.models.newton import LogLoss, serialize_blocks
from leadsieve.models.preprocessing import (
    Preprocessing,
    category_term_name,
    number_term,
)
from leadsieve.models.terms import Term
from leadsieve.models.training_set import BALANCED_WEIGHT, TrainingSet
from leadsieve.operators.lookups import lookup_expressions
from leadsieve.operators.ordering import POSITION, rank_rows

ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 1_000_000

# Categorical features join the preconditioner's core, lowest cardinality first, up to these limits on its terms and
# Hessian entries. The choice of core only affects how many passes a fit needs.
MAX_CORE_TERMS = 80
MAX_CORE_VALUES = 1 << 23

# Models with at most this many terms put all of them in the core, so each Newton step takes a single pass.
SMALL_MODEL_TERMS = 640


@dataclass(frozen=True)
class Logistic:
    """Minimizes the total log loss plus an L2 penalty (half the sum of squared coefficients) that excludes the intercept."""

    balanced: bool = True

    def fit(self, training_set: TrainingSet) -> LinearModel:
        """Fit the model on all training leads. Raise ``UnusableModelError`` if it does not converge."""
        terms = _terms(training_set.preprocessing)
        encoded_df = _encode_leads(
            training_set, BALANCED_WEIGHT if self.balanced else "1D"
        )
        coefficients = LogLoss(
            serialize_blocks(encoded_df), len(terms), _select_core_terms(terms)
        ).minimum()
        fitted_terms = (
            term._replace(coefficient=value)
            for term, value in zip(terms, coefficients.tolist(), strict=True)
        )
        # Sort the terms like a loaded model does, so that both sum them in the same order.
        return LinearModel(tuple(sorted(fitted_terms)))


def _terms(preprocessing: Preprocessing) -> list[Term]:
    """Build the unfitted terms: the intercept, the numeric features, then the indicators ordered by slot and value."""
    if preprocessing.term_count >= MAX_TERMS:
        raise UnusableModelError(
            f"A linear model cannot hold more than {MAX_TERMS} terms; use a tree model"
        )
    terms = [Term(INTERCEPT, INTERCEPT, fill_value=1.0)]
    statistics = preprocessing.statistics
    for name in preprocessing.features.numbers:
        feature_stats = statistics[name]
        terms.append(
            Term(
                number_term(name),
                name,
                None,
                feature_stats.fill_number,
                feature_stats.center,
                feature_stats.spread,
            )
        )
    for slot, category in sorted(
        preprocessing.categories.select("slot", "value").collect()
    ):
        name = preprocessing.features.categories[slot]
        is_mode = category == statistics[name].fill_category
        terms.append(
            Term(
                category_term_name(name, category),
                name,
                category,
                fill_value=float(is_mode),
            )
        )
    return terms


def _encode_leads(training_set: TrainingSet, weight_expr: str) -> DataFrame:
    """Encode the label, weight and dense inputs as doubles, followed by each category's term index as a long.

    The term index column is entirely null for a feature that is null for every lead.
    """
    preprocessing = training_set.preprocessing
    dense_exprs = [
        "1D",
        *map(preprocessing.standardized, preprocessing.features.numbers),
    ]
    ranked_df = rank_rows(
        preprocessing.categories, named_struct(slot="slot", value="value")
    )
    index_columns = {
        f"_term_{slot}": name
        for slot, name in enumerate(preprocessing.features.categories)
    }
    indexed_df = lookup_expressions(
        training_set.rows,
        with_columns(ranked_df, result=f"{POSITION} + {len(dense_exprs) - 1}"),
        index_columns,
        [LEAD_ID],
    )
    input_exprs = {
        f"_input_{index}": f"double({sql})"
        for index, sql in enumerate([LABEL, weight_expr, *dense_exprs])
    }
    encoded_df = project(
        with_columns(indexed_df, **input_exprs),
        *input_exprs,
        *index_columns,
        _place=f"xxhash64({LEAD_ID})",
    )
    # Tasks aggregate their rows incrementally, so more than one partition per core is only needed to bound the sort size.
    num_cores = indexed_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = math.ceil(
        max(
            min(training_set.size / ROWS_PER_TASK, num_cores),
            training_set.size / MAX_ROWS_PER_TASK,
        )
    )
    return (
        encoded_df.repartition(num_partitions, "_place")
        .sortWithinPartitions("_place")
        .drop("_place")
    )


def _select_core_terms(terms: Sequence[Term]) -> np.ndarray:
    """Return the indices of the intercept, the numeric terms and the indicators of low-cardinality features."""
    if len(terms) <= SMALL_MODEL_TERMS:
        return np.arange(len(terms))
    cardinalities = Counter(term.feature for term in terms if term.category is not None)
    capacity = (
        min(MAX_CORE_TERMS, MAX_CORE_VALUES // len(terms))
        - len(terms)
        + cardinalities.total()
    )
    names = sorted(cardinalities, key=cardinalities.get)
    excluded_features = {
        name
        for name, running_total in zip(names, accumulate(map(cardinalities.get, names)))
        if running_total > capacity
    }
    return np.flatnonzero(
        [
            term.category is None or term.feature not in excluded_features
            for term in terms
        ]
    )
