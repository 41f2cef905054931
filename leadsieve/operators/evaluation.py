"""Ranking and classification metrics for lead scores. All metrics are exact, and ties are broken by ``lead_id``.

Multiple methods are evaluated together in long format: one row (method, lead_id, label, score) per method and lead.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from leadsieve.columns import CONTEXT_FEATURES, LABEL, LEAD_ID
from leadsieve.functions.expressions import (
    function_call,
    with_columns,
    literal,
    explode_structs,
    project,
    named_struct,
    aggregate_by,
    map_lookup,
)
from leadsieve.functions.numeric import safe_divide
from leadsieve.operators.cleaning import union_all
from leadsieve.operators.ordering import (
    POSITION,
    ROWS_TOTAL,
    average_rank_sql,
    rank_rows,
)

# A score at or above the threshold predicts conversion. A mapping overrides it for methods with non-probability scores.
Threshold = float | Mapping[str, float] | None
PROBABILITY_THRESHOLD = 0.5

TOP_PERCENTAGES = (10, 20)
TOP_K_SIZES = (50, 100, 200, 500, 1000)
MIN_SEGMENT_SIZE = 20

PER_CLASS_METRICS = ("precision", "recall", "f1")
CLASSIFICATION_METRICS = ("accuracy", *PER_CLASS_METRICS)
TOP_PERCENT_METRICS = tuple(
    f"top_{percent}_{metric}"
    for percent in TOP_PERCENTAGES
    for metric in ("rate", "lift", "capture")
)

# Sort keys for leaderboards.
LIFT_SORT_METRICS = ("top_10_lift", "roc_auc", "f1")
AUC_SORT_METRICS = ("roc_auc", "f1")


def unpivot_scores(
    df: DataFrame, scores: Mapping[str, str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot a table to long format, given one score expression per method."""
    explode_expr = explode_structs(
        named_struct(method=literal(method), score=score)
        for method, score in scores.items()
    )
    return df.selectExpr(explode_expr, LEAD_ID, LABEL, *passthrough_cols)


def score_metrics(
    scores: DataFrame,
    threshold: Threshold = PROBABILITY_THRESHOLD,
    groups: Sequence[str] = ("method",),
    stored_size: int | None = None,
) -> DataFrame:
    """Compute ``n``, classification metrics at ``threshold``, ``roc_auc`` and top-percent metrics per group.

    All metrics share a single ranking. ROC AUC uses the rank-sum statistic, with ties counting as half.
    ``stored_size`` is the row count of ``scores`` if it is materialized.
    """
    ranked_df = rank_rows(
        scores, "-score", [LEAD_ID], within=groups, stored_size=stored_size
    )
    ranked_df = with_columns(ranked_df, predicted=_prediction(threshold))
    positives = f"sum({LABEL})"
    rank_sum = f"sum({LABEL} * {average_rank_sql(descending=True)})"
    top_metrics = {}
    for percent in TOP_PERCENTAGES:
        top_labels = f"IF({POSITION} <= {_top_size_sql(percent)}, {LABEL}, NULL)"
        top_metrics[f"top_{percent}_rate"] = f"avg({top_labels})"
        top_metrics[f"top_{percent}_lift"] = (
            f"try_divide(avg({top_labels}), avg({LABEL}))"
        )
        top_metrics[f"top_{percent}_capture"] = (
            f"try_divide(sum({top_labels}), {positives})"
        )
    return aggregate_by(
        ranked_df,
        *groups,
        n="count(*)",
        accuracy=f"avg(int(predicted = {LABEL}))",
        **_class_metrics_sql(f"sum(predicted * {LABEL})", "sum(predicted)", positives),
        roc_auc=f"try_divide({rank_sum} - {positives} / 2 * ({positives} + 1), double({positives}) * sum(1 - {LABEL}))",
        **top_metrics,
    )


def build_leaderboard(
    metrics: DataFrame, sort_metrics: Sequence[str], name_col: str, *partition_cols: str
) -> DataFrame:
    """Add a ``place`` column ranking one row per method by ``sort_metrics`` descending, then by ``name_col``."""
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    )
    order_by = ", ".join(
        [*(f"{metric} DESC NULLS LAST" for metric in sort_metrics), name_col]
    )
    return with_columns(
        metrics, place=f"row_number() OVER ({partition_clause} ORDER BY {order_by})"
    )


def classification_report(
    scores: DataFrame, threshold: Threshold = PROBABILITY_THRESHOLD
) -> DataFrame:
    """Return confusion counts, precision, recall and F1 per class, plus macro and support-weighted averages."""
    confusion = aggregate_by(
        with_columns(scores, predicted=_prediction(threshold)),
        LABEL,
        "predicted",
        n="count(*)",
    )
    # Add a zero-count row so that both classes appear even if there are no scores.
    padded_confusion = confusion.union(
        scores.sparkSession.range(1).selectExpr("0", "0", "0L")
    )

    def count_where(condition: str) -> str:
        return f"sum(IF({condition}, n, 0))"

    is_actual = f"{LABEL} = int(class_name)"
    is_predicted = "predicted = int(class_name)"
    per_class_df = aggregate_by(
        with_columns(padded_confusion, class_name="explode(array('0', '1'))"),
        "class_name",
        support=count_where(is_actual),
        predicted_0=count_where(f"{is_actual} AND predicted = 0"),
        predicted_1=count_where(f"{is_actual} AND predicted = 1"),
        **_class_metrics_sql(
            count_where(f"{is_actual} AND {is_predicted}"),
            count_where(is_predicted),
            count_where(is_actual),
        ),
    )

    def average_metrics(name: str, weight: str) -> DataFrame:
        averages = {
            metric: safe_divide(f"sum({weight} * {metric})", f"sum({weight})")
            for metric in PER_CLASS_METRICS
        }
        return aggregate_by(
            per_class_df, class_name=literal(name), support="sum(support)", **averages
        )

    return union_all(
        [
            per_class_df,
            average_metrics("macro avg", "1"),
            average_metrics("weighted avg", "support"),
        ]
    )


def compute_threshold_curve(scores: DataFrame) -> DataFrame:
    """Compute the selected lead count, precision, recall and false-positive rate at each distinct score threshold."""
    score_counts = aggregate_by(
        scores, "score", positives=f"sum({LABEL})", negatives=f"sum(1 - {LABEL})"
    )
    return project(
        rank_rows(
            score_counts,
            "-score",
            weights={"positives": "positives", "negatives": "negatives"},
        ),
        threshold="score",
        selected="positives_through + negatives_through",
        true_positives="positives_through",
        precision="positives_through / selected",
        recall=safe_divide("positives_through", "positives_total"),
        false_positive_rate=safe_divide("negatives_through", "negatives_total"),
    )


def segment_stability(
    scores: DataFrame,
    segments: Sequence[str] = CONTEXT_FEATURES,
    min_size: int = MIN_SEGMENT_SIZE,
) -> DataFrame:
    """Compute each method's top-percent rates and lifts for every segment value with at least ``min_size`` leads."""
    groups = ["segment", "segment_value", "method"]
    segmented_df = scores.selectExpr(
        explode_structs(
            named_struct(segment=literal(segment), segment_value=segment)
            for segment in segments
        ),
        "method",
        "score",
        LEAD_ID,
        LABEL,
    )
    ranked_df = rank_rows(
        segmented_df.filter("segment_value IS NOT NULL"),
        "-score",
        [LEAD_ID],
        within=groups,
    )
    top_metrics = {}
    for percent in TOP_PERCENTAGES:
        rate = f"avg(IF({POSITION} <= {_top_size_sql(percent)}, {LABEL}, NULL))"
        top_metrics |= {
            f"top{percent}_rate": rate,
            f"top{percent}_lift": f"try_divide({rate}, avg({LABEL}))",
        }
    eligible_df = ranked_df.filter(f"{ROWS_TOTAL} >= {min_size}")
    return aggregate_by(
        eligible_df, *groups, n="count(*)", overall_rate=f"avg({LABEL})", **top_metrics
    )


def top_k_lift(
    scored: DataFrame, score: str, label: str, lengths: Sequence[int] = TOP_K_SIZES
) -> DataFrame:
    """Compute the conversion rate and lift of the top ``k`` leads, for fixed sizes and percentages.

    Cutoffs above the number of leads are omitted. Unlabelled leads count towards ``k`` but are excluded from rates.
    """
    k_exprs = {str(k): f"{k}L" for k in lengths}
    k_exprs |= {f"{percent}%": _top_size_sql(percent) for percent in TOP_PERCENTAGES}
    cutoffs = (
        named_struct(
            cutoff=literal(name),
            k=f"max({k_expr})",
            rate=f"avg(IF({POSITION} <= {k_expr}, {label}, NULL))",
        )
        for name, k_expr in k_exprs.items()
    )
    totals = aggregate_by(
        rank_rows(scored.select(LEAD_ID, score, label), f"-{score}", [LEAD_ID]),
        leads="count(*)",
        overall=f"avg({label})",
        cutoffs=function_call("array", cutoffs),
    )
    valid_cutoffs = totals.selectExpr("inline(cutoffs)", "leads", "overall").filter(
        "k <= leads"
    )
    return project(
        valid_cutoffs, "cutoff", "k", "rate", lift="IF(overall = 0, 0D, rate / overall)"
    )


def _prediction(threshold: Threshold) -> str:
    if isinstance(threshold, Mapping):
        return f"IF(score >= coalesce({map_lookup('method', threshold)}, {literal(PROBABILITY_THRESHOLD)}), 1, 0)"
    return f"IF(score >= {literal(threshold)}, 1, 0)"


def _top_size_sql(percent: int) -> str:
    return f"greatest({ROWS_TOTAL} * {percent} div 100, 1)"


def _class_metrics_sql(
    true_positives: str, predicted_positives: str, actual_positives: str
) -> dict[str, str]:
    return {
        "precision": safe_divide(true_positives, predicted_positives),
        "recall": safe_divide(true_positives, actual_positives),
        "f1": safe_divide(
            f"2 * {true_positives}", f"{predicted_positives} + {actual_positives}"
        ),
    }
