"""Jobs that fit and calibrate the scorecard and evaluate it on holdout leads."""

from pyspark.sql import DataFrame, SparkSession

from leadsieve.columns import (
    CONTEXT_FEATURES,
    CONVERTED,
    FEATURES,
    LABEL,
    LEAD_ID,
    SCORECARD_COLUMNS,
)
from leadsieve.functions.expressions import with_columns, literal, project, aggregate_by
from leadsieve.models.calibration import Calibration, expected_conversions
from leadsieve.operators import evaluation, scorecards, splitting
from leadsieve.operators.cleaning import clean_leads, union_all
from leadsieve.operators.distributions import median
from leadsieve.operators.encodings import TargetEncoding
from leadsieve.operators.evaluation import (
    CLASSIFICATION_METRICS,
    TOP_PERCENT_METRICS,
    unpivot_scores,
    build_leaderboard,
    score_metrics,
)
from leadsieve.operators.features import fill_missing_features
from leadsieve.operators.fitted_scorecard import (
    compute_holdout_scores,
    compute_training_distributions,
    with_holdout_priority,
)
from leadsieve.operators.master import with_owner
from leadsieve.operators.splitting import IS_TEST, IS_TRAIN
from leadsieve.operators.weights import CONTEXT_SCORECARD, SCORE_DECIMALS
from leadsieve.plans.inputs import (
    load_saved_model,
    split_features,
    checkpointed_features,
)
from leadsieve.runtime import checkpoint, checkpoint_measured, run_concurrently
from leadsieve.sources.crm import read_crm_tables, read_raw
from leadsieve.sources.outputs import OutputWriter
from leadsieve.sources.schemas import LEADS, USERS
from leadsieve.sources.tables import create_local_table, read_table

# Method name that identifies the fitted scorecard in reports.
SCORECARD_METHOD = "scorecard_v8"


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = splitting.TEST_FRACTION,
    seed: int = splitting.SEED,
) -> DataFrame:
    """Split the leads deterministically into training and test sets with the same conversion rate."""
    return splitting.stratified_split(
        splitting.training_labels(read_raw(spark, data_dir, LEADS)), test_share, seed
    )


def fit_target_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the smoothed conversion rate of each status, source and owner role on the training set."""
    leads, users = read_crm_tables(spark, data_dir, LEADS, USERS)
    train = splitting.stratified_split(splitting.training_labels(leads)).filter(
        IS_TRAIN
    )
    return TargetEncoding.fit(
        with_owner(clean_leads(leads), users).join(train, LEAD_ID),
        CONTEXT_FEATURES,
        LABEL,
    ).table


def fit_feature_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distribution of each numeric scorecard feature on the training set."""
    return compute_training_distributions(
        split_features(spark, data_dir).filter(IS_TRAIN),
        CONTEXT_SCORECARD.numeric_features,
    )


def fitted_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all leads with a scorecard fitted on the training set only."""
    scored = compute_holdout_scores(split_features(spark, data_dir)).drop(*FEATURES)
    return project(
        with_holdout_priority(scored), LEAD_ID, "split", LABEL, *SCORECARD_COLUMNS
    )


def calibrate_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    chance: float = 0.5,
) -> DataFrame:
    """Calibrate the fitted scorecard's scores to conversion probabilities, using the training set only.

    Saves the ``calibration``. Reports expected and actual conversions per bucket on the test set, and the
    lowest training score whose calibrated probability reaches ``chance``.
    """
    writer = OutputWriter(spark, output_dir)
    output_columns = (LEAD_ID, "split", LABEL, "priority_score", "priority_bucket")
    scored = checkpoint(fitted_scorecard(spark, data_dir).select(*output_columns))
    calibration = Calibration.fit(scored.filter(IS_TRAIN))
    threshold = calibration.lowest_score_reaching(chance)
    calibrated = calibration.apply(scored)
    rows_and_schema = [
        (chance, threshold is not None, threshold)
    ], "chance double, is_reached boolean, lowest_score double"
    calibration.save(spark, writer.path("calibration"))
    writer.reports(
        {
            "expected_conversions": lambda: expected_conversions(
                calibrated.filter(IS_TEST)
            ),
            "action_threshold": lambda: create_local_table(spark, *rows_and_schema),
        }
    )
    return calibrated


def apply_calibration(
    spark: SparkSession, table_path: str, calibration_path: str
) -> DataFrame:
    """Add conversion probabilities from a saved calibration to any saved table of fitted scores."""
    return Calibration.load(spark, calibration_path).apply(
        read_table(spark, table_path)
    )


def scorecard_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the fitted scorecard on the test set, using the median training score as the threshold."""
    scores, test_count, threshold = _compute_test_scores(spark, data_dir)
    metrics = with_columns(
        score_metrics(scores, threshold, (), test_count),
        threshold=f"double({literal(threshold)})",
    )
    return project(
        metrics,
        "n",
        "threshold",
        *CLASSIFICATION_METRICS,
        "roc_auc",
        *TOP_PERCENT_METRICS,
    )


def scorecard_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fitted scorecard's confusion matrix counts and per-class metrics on the test set."""
    scores, _, threshold = _compute_test_scores(spark, data_dir)
    return evaluation.classification_report(scores, threshold)


def score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute workload, precision and recall at every threshold of the fitted scorecard, for threshold selection."""
    test = compute_holdout_scores(split_features(spark, data_dir)).filter(IS_TEST)
    return evaluation.compute_threshold_curve(
        project(test, LABEL, score="priority_score")
    )


def segment_stability(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Evaluate how well the fitted scorecard and a saved model rank within each status, source and owner role."""
    model = load_saved_model(spark, data_dir, model_path)
    test = model.predict(
        compute_holdout_scores(
            split_features(spark, data_dir, whole_table=True)
        ).filter(IS_TEST)
    )
    score_exprs = {
        SCORECARD_METHOD: "priority_score",
        "saved_model": f"round(logit, {SCORE_DECIMALS})",
    }
    return evaluation.segment_stability(
        unpivot_scores(test, score_exprs, *CONTEXT_FEATURES)
    )


def top_k_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion lift of the context scorecard's top-ranked leads over the overall average."""
    scored = scorecards.compute_context_scores(checkpointed_features(spark, data_dir))
    return evaluation.top_k_lift(scored, "priority_score", CONVERTED)


def compare_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the equal-weight, rule and fitted scorecards on the test set. None of them is fitted on test labels."""
    features = split_features(spark, data_dir)
    score_columns = (LEAD_ID, "split", LABEL, "priority_score")
    scorers = {
        "equal": lambda: scorecards.equal_scorecard(features),
        "rules": lambda: scorecards.with_priority(
            scorecards.rule_scores(fill_missing_features(features), [LEAD_ID]).select(
                *score_columns
            ),
            [LEAD_ID],
        ),
        "fitted": lambda: with_holdout_priority(
            compute_holdout_scores(features).select(*score_columns)
        ),
    }
    scores = checkpoint(
        union_all(
            unpivot_scores(
                scored.filter(IS_TEST), {name: "priority_score"}, "priority_bucket"
            )
            for name, scored in zip(
                scorers, run_concurrently(spark, scorers.values()), strict=True
            )
        )
    )
    fitted_bucket = f"max(IF(method = 'fitted', priority_bucket, NULL)) OVER (PARTITION BY {LEAD_ID})"
    agreement = aggregate_by(
        with_columns(scores, agrees=f"int(priority_bucket = {fitted_bucket})"),
        "method",
        bucket_agreement="avg(agrees)",
    )
    metrics = (
        score_metrics(scores)
        .select("method", "roc_auc", *TOP_PERCENT_METRICS)
        .join(agreement, "method")
    )
    return build_leaderboard(metrics, ["top_10_lift", "roc_auc"], "method")


def _compute_test_scores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, int, float | None]:
    """Return the checkpointed test scores, their row count and the median training score."""
    scored = project(
        compute_holdout_scores(split_features(spark, data_dir)),
        LEAD_ID,
        "split",
        LABEL,
        score="priority_score",
    )
    scores, metrics = checkpoint_measured(scored, size=f"count_if({IS_TEST})")
    return (
        scores.filter(IS_TEST),
        metrics["size"],
        median(scores.filter(IS_TRAIN), "score"),
    )
