"""Scorecards that score each lead relative to the other leads in its batch.

Each normalizes features to strengths from 0 to 1, mostly percentiles, and combines them into a weighted score
from 0 to 100. A lead without tasks has null days-since values and is treated as most urgent. The input is scanned
more than once, so pass a materialized or checkpointed DataFrame.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leadsieve.columns import CONTEXT_FEATURES, CONVERTED, LEAD_ID
from leadsieve.functions.expressions import with_columns, literal, project, map_lookup
from leadsieve.operators.distributions import with_percentiles
from leadsieve.operators.encodings import TargetEncoding
from leadsieve.operators.ordering import (
    RANK_COLUMNS,
    POSITION,
    ROWS_TOTAL,
    average_rank_sql,
    rank_rows,
)
from leadsieve.operators.reasons import (
    CONTEXT_PERCENTILE_COLUMNS,
    TOP_SIGNALS,
    select_top_signals,
    signals_to_reasons,
)
from leadsieve.operators.sketches import with_estimated_percentiles
from leadsieve.operators.weights import (
    CONTEXT_SCORECARD,
    DEFAULT_CONTEXT_SCORE,
    EQUAL_SCORECARD,
    FIXED_CONTEXT_SCORES,
    RULE_SCORECARD,
    URGENCY_WEIGHTS,
    strength,
    with_bucket_and_action,
)
from leadsieve.runtime import checkpoint

RATE_COLUMNS = tuple(f"_{feature}_rate" for feature in CONTEXT_FEATURES)

# Maps each column that the context scorecard percentile-ranks to its output strength column.
CONTEXT_INPUTS = {
    **dict(zip(RATE_COLUMNS, map(strength, CONTEXT_FEATURES), strict=True)),
    **{feature: strength(feature) for feature in CONTEXT_SCORECARD.numeric_features},
}


def equal_scorecard(features: DataFrame) -> DataFrame:
    """Score leads on task activity only, with equal weights. Bucket thresholds apply to the score, not its percentile."""
    strength_columns = {
        feature: strength(feature) for feature in EQUAL_SCORECARD.numeric_features
    }
    return with_bucket_and_action(
        EQUAL_SCORECARD.weigh(
            with_percentiles(features, strength_columns, [LEAD_ID], URGENCY_WEIGHTS)
        ),
        "priority_score",
    )


def compute_context_scores(features: DataFrame) -> DataFrame:
    """Score leads on activity and on the conversion rates of their status, source and owner role.

    The rates include each lead's own label (target leakage). To evaluate the ranking, use ``FittedScorecard``
    on held-out leads.
    """
    return CONTEXT_SCORECARD.weigh(with_context_strengths(features))


def with_context_strengths(features: DataFrame) -> DataFrame:
    """Add a strength column for each context scorecard input."""
    return with_percentiles(
        _with_conversion_rates(features), CONTEXT_INPUTS, [LEAD_ID], URGENCY_WEIGHTS
    ).drop(*RATE_COLUMNS)


def estimated_context_scorecard(features: DataFrame) -> DataFrame:
    """Compute the context scorecard from approximate percentiles without shuffling leads. Score error is at most 0.14."""
    scored = CONTEXT_SCORECARD.weigh(
        with_estimated_percentiles(
            _with_conversion_rates(features), CONTEXT_INPUTS, URGENCY_WEIGHTS
        )
    )
    scores = checkpoint(scored.select(LEAD_ID, "priority_score"))
    return with_bucket_and_action(
        with_estimated_percentiles(scores, {"priority_score": "priority_percentile"})
    )


def rule_scores(features: DataFrame, row_key: Sequence[str]) -> DataFrame:
    """Score leads without labels, using fixed context scores.

    Missing features must already be filled, e.g. by ``fill_missing_features``. Also adds each lead's top signals,
    which ``signals_to_reasons`` converts to reasons.
    """
    with_context = with_columns(
        features,
        **{
            strength(
                feature
            ): f"coalesce({map_lookup(f'lower({feature})', scores)}, {literal(DEFAULT_CONTEXT_SCORE)})"
            for feature, scores in FIXED_CONTEXT_SCORES.items()
        },
    )
    percentile_columns = {
        feature: strength(feature) for feature in RULE_SCORECARD.numeric_features
    } | CONTEXT_PERCENTILE_COLUMNS
    return RULE_SCORECARD.weigh(
        select_top_signals(
            with_percentiles(with_context, percentile_columns, row_key, URGENCY_WEIGHTS)
        )
    )


def with_priority(scored: DataFrame, row_key: Sequence[str]) -> DataFrame:
    """Add the score percentile, bucket, action and ``rank`` in a single shuffle. ``row_key`` breaks ties.

    Every column of ``scored`` is shuffled, so select only the required columns first.
    """
    ranked = with_columns(
        rank_rows(scored, "-priority_score", row_key),
        priority_percentile=f"{average_rank_sql(descending=True)} / {ROWS_TOTAL}",
        rank=POSITION,
    )
    return with_bucket_and_action(ranked.drop(*RANK_COLUMNS))


def rank_by_rules(
    features: DataFrame, row_key: Sequence[str], only: Sequence[str] | None = None
) -> DataFrame:
    """Apply the rule scorecard and add rank, bucket, action and reasons. ``only`` selects the input columns to keep."""
    scored = rule_scores(features, row_key)
    if only is not None:
        scored = project(scored, *row_key, *only, "priority_score", TOP_SIGNALS)
    return signals_to_reasons(with_priority(scored, row_key))


def _with_conversion_rates(features: DataFrame) -> DataFrame:
    return TargetEncoding.fit(features, CONTEXT_FEATURES, CONVERTED).apply(
        features, RATE_COLUMNS, [LEAD_ID]
    )
