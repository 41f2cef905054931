"""Jobs that train, compare and explain the classifiers used as benchmarks for the scorecards."""

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadsieve.columns import (
    CONTEXT_FEATURES,
    CONVERTED,
    FEATURES,
    LABEL,
    LEAD_ID,
    SCORECARD_COLUMNS,
)
from leadsieve.functions.expressions import with_columns, literal, project
from leadsieve.functions.schema import numeric_columns, require_columns, text_columns
from leadsieve.models import rare_categories, selection, shapley
from leadsieve.models.logistic import Logistic
from leadsieve.models.preprocessing import (
    FeatureSet,
    Preprocessing,
    count_categories,
    compute_preprocessing_statistics,
)
from leadsieve.models.selection import (
    BENCHMARK_CLASSIFIERS,
    BOOSTED_CLASSIFIERS,
    LEAD_TABLE_CANDIDATES,
    Classifiers,
)
from leadsieve.models.training_set import TrainingSet
from leadsieve.models.trees import MIN_LEAF_SIZE, Boosting, Forest
from leadsieve.operators import evaluation, scorecards
from leadsieve.operators.cleaning import union_all
from leadsieve.operators.distributions import median
from leadsieve.operators.evaluation import (
    AUC_SORT_METRICS,
    LIFT_SORT_METRICS,
    CLASSIFICATION_METRICS,
    unpivot_scores,
    build_leaderboard,
    score_metrics,
)
from leadsieve.operators.features import (
    CONTACT_CATEGORICAL_FEATURES,
    CONTACT_NUMERIC_FEATURES,
    build_contact_features,
    fill_missing_features,
)
from leadsieve.operators.fitted_scorecard import (
    compute_holdout_scores,
    with_holdout_priority,
)
from leadsieve.operators.master import model_ready
from leadsieve.operators.splitting import (
    IS_TEST,
    IS_TRAIN,
    stratified_split,
    training_labels,
)
from leadsieve.plans.inputs import crm_master, split_features
from leadsieve.plans.preparation import DEFAULT_AS_OF
from leadsieve.plans.validation import SCORECARD_METHOD
from leadsieve.runtime import checkpoint, run_concurrently
from leadsieve.sources.crm import read_raw
from leadsieve.sources.outputs import OutputWriter
from leadsieve.sources.schemas import LEADS
from leadsieve.sources.tables import read_table

CANONICAL_FEATURE_SET = FeatureSet()
LEAD_TABLE_FEATURE_SET = FeatureSet(
    CONTACT_NUMERIC_FEATURES, CONTACT_CATEGORICAL_FEATURES
)

LOGISTIC_METHOD = "logistic_regression"
MISSING_CATEGORY = "missing"
LEAD_TABLE_TEST_FRACTION = 0.25

BENCHMARK_FOREST = BENCHMARK_CLASSIFIERS["random_forest"]
EXPLAINED_FOREST = LEAD_TABLE_CANDIDATES["random_forest"]
FOREST_DEPTHS = (3, 6, 12, None)


def fit_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's imputation and standardization statistics on the training set."""
    train = split_features(spark, data_dir).filter(IS_TRAIN)
    return compute_preprocessing_statistics(
        train,
        CANONICAL_FEATURE_SET,
        train.count(),
        count_categories(train, CANONICAL_FEATURE_SET.categories),
    )


def encode_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize and one-hot encode the features of all leads, fitting on the training set only."""
    features = split_features(spark, data_dir)
    train = features.filter(IS_TRAIN)
    return Preprocessing.fit(train, CANONICAL_FEATURE_SET, train.count()).encode(
        features
    )


def train_logistic_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the class-balanced logistic regression benchmark, and return its test set predictions."""
    train, test = _load_train_test(spark, data_dir)
    model = Logistic().fit(train)
    model.save(spark, OutputWriter(spark, output_dir).path("logistic_model"))
    return model.predict(test).select(LEAD_ID, LABEL, "probability")


def logistic_top_coefficients(
    spark: SparkSession, data_dir: str, size: int = selection.NUM_TOP_INPUTS
) -> DataFrame:
    """Return the most influential features of the logistic regression benchmark, with their signed coefficients."""
    train, _ = _load_train_test(spark, data_dir)
    return selection.top_inputs(spark, Logistic().fit(train), size).withColumnRenamed(
        "weight", "coefficient"
    )


def train_random_forest(
    spark: SparkSession, data_dir: str, forest: Forest = BENCHMARK_FOREST
) -> DataFrame:
    """Train a class-balanced random forest and return its test set predictions."""
    train, test = _load_train_test(spark, data_dir)
    return forest.fit(train).predict(test).select(LEAD_ID, LABEL, "probability")


def train_full_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = BENCHMARK_FOREST.trees,
    max_nodes: int = BENCHMARK_FOREST.max_nodes,
) -> DataFrame:
    """Train and save a random forest limited only by ``max_nodes``, and return its test set predictions."""
    train, test = _load_train_test(spark, data_dir)
    model = Forest(trees, depth=None, leaf_size=1, max_nodes=max_nodes).fit(train)
    model.save(spark, OutputWriter(spark, output_dir).path("full_forest"))
    return model.predict(test).select(LEAD_ID, LABEL, "probability")


def compare_forest_depths(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = 50,
    max_nodes: int = 100_000,
    depths: Sequence[int | None] = FOREST_DEPTHS,
) -> DataFrame:
    """Compare a random forest's size and ranking quality at several maximum depths, including unlimited depth."""
    forest = Forest(trees, leaf_size=1, max_nodes=max_nodes)
    report = selection.compare_depths(
        split_features(spark, data_dir), CANONICAL_FEATURE_SET, forest, depths
    )
    return OutputWriter(spark, output_dir).report("forest_depths", checkpoint(report))


def train_boosted_trees(
    spark: SparkSession, data_dir: str, classifiers: Classifiers = BOOSTED_CLASSIFIERS
) -> DataFrame:
    """Train two gradient-boosted models and return the test set predictions of each."""
    train, test = _load_train_test(spark, data_dir)
    return selection.predict_all(selection.fit_all(train, classifiers), test)


def tree_feature_importance(
    spark: SparkSession,
    data_dir: str,
    size: int = selection.NUM_TOP_INPUTS,
    trees: Forest | Boosting = EXPLAINED_FOREST,
) -> DataFrame:
    """Return a tree model's most important features, ranked by their share of the total impurity decrease."""
    train, _ = _load_train_test(spark, data_dir)
    return selection.top_inputs(spark, trees.fit(train), size).withColumnRenamed(
        "weight", "importance"
    )


def tree_shapley_values(
    spark: SparkSession, data_dir: str, trees: Forest | Boosting = EXPLAINED_FOREST
) -> DataFrame:
    """Decompose a tree model's prediction for each test lead into additive per-feature Shapley values."""
    train, test = _load_train_test(spark, data_dir)
    return shapley.compute_tree_shapley_values(trees.fit(train), test)


def holdout_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the fitted scorecard with the logistic regression benchmark on the test set, and return the comparison.

    Also writes the segment stability report, the test leads with both scores, and the logistic regression model.
    """
    writer = OutputWriter(spark, output_dir)
    features = split_features(spark, data_dir)
    scored, model = run_concurrently(
        spark,
        [
            lambda: checkpoint(with_holdout_priority(compute_holdout_scores(features))),
            lambda: Logistic().fit(
                TrainingSet.of(features.filter(IS_TRAIN), CANONICAL_FEATURE_SET)
            ),
        ],
    )
    model.save(spark, writer.path("logistic_model"))
    test = model.predict(scored.filter(IS_TEST)).withColumnRenamed(
        "probability", "model_probability"
    )
    test = writer.table(
        "test_predictions",
        project(
            test, LEAD_ID, *FEATURES, *SCORECARD_COLUMNS, "model_probability", LABEL
        ),
    )
    score_cols_by_method = {
        SCORECARD_METHOD: "priority_score",
        LOGISTIC_METHOD: "model_probability",
    }
    scores = unpivot_scores(test, score_cols_by_method, *CONTEXT_FEATURES)

    def compare_methods() -> DataFrame:
        thresholds = {
            SCORECARD_METHOD: median(scored.filter(IS_TRAIN), "priority_score")
        }
        return checkpoint(
            build_leaderboard(
                score_metrics(scores, thresholds).drop("n"), LIFT_SORT_METRICS, "method"
            )
        )

    report_builders = {
        "method_comparison": compare_methods,
        "segment_stability": partial(evaluation.segment_stability, scores),
    }
    return writer.reports(report_builders)["method_comparison"]


def compare_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    classifiers: Classifiers = BENCHMARK_CLASSIFIERS,
) -> DataFrame:
    """Train four classifiers on the same split, rank them by top-decile lift, and save the report and best model."""
    writer = OutputWriter(spark, output_dir)
    report, best_model, *_ = selection.compare(
        split_features(spark, data_dir), CANONICAL_FEATURE_SET, classifiers
    )
    best_model.save(spark, writer.path("best_model"))
    return writer.report("model_comparison", report)


def compare_models_on_table(
    spark: SparkSession,
    table_path: str,
    output_dir: str | None = None,
    classifiers: Classifiers = BENCHMARK_CLASSIFIERS,
) -> DataFrame:
    """Rank the classifiers by AUC on any stored lead table, and save the report and best model.

    All columns are used as features except personal data, dates, conversion ids and scorecard outputs.
    """
    writer = OutputWriter(spark, output_dir)
    table = model_ready(
        require_columns(read_table(spark, table_path), [LEAD_ID]),
        keep_owner_is_active=True,
    )
    split = stratified_split(project(table, LEAD_ID, label=f"coalesce({CONVERTED}, 0)"))
    comparison = selection.compare(
        checkpoint(table.join(split, LEAD_ID)),
        _infer_feature_set(table),
        classifiers,
        AUC_SORT_METRICS,
    )
    comparison.best.save(spark, writer.path("best_model"))
    counts = {
        "term_count": f"{comparison.term_count}L",
        "test_count": f"{comparison.test_count}L",
    }
    report = project(
        with_columns(comparison.report, **counts),
        "model",
        *counts,
        *CLASSIFICATION_METRICS,
        "roc_auc",
        "place",
    )
    return writer.report("model_comparison", report)


def owner_feature_ablation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    classifiers: Classifiers = BENCHMARK_CLASSIFIERS,
) -> DataFrame:
    """Compare the classifiers with and without the owner id to measure its predictive value."""
    writer = OutputWriter(spark, output_dir)
    split = stratified_split(training_labels(read_raw(spark, data_dir, LEADS)))
    table = model_ready(crm_master(spark, data_dir))
    rows = checkpoint(table.join(split, LEAD_ID))

    def run_comparison(dataset: str, keep_owner_id: bool) -> DataFrame:
        feature_set = _infer_feature_set(
            model_ready(table, keep_owner_id=keep_owner_id)
        )
        report, best_model, *_ = selection.compare(
            rows, feature_set, classifiers, AUC_SORT_METRICS
        )
        best_model.save(spark, writer.path(f"best_model_{dataset}"))
        dataset_report = report.selectExpr(
            f"{literal(dataset)} AS dataset",
            "model",
            *CLASSIFICATION_METRICS,
            "roc_auc",
            "place",
        )
        return writer.report(f"model_comparison_{dataset}", dataset_report)

    reports = run_concurrently(
        spark,
        [
            partial(run_comparison, "with_owner", True),
            partial(run_comparison, "no_owner", False),
        ],
    )
    return writer.report("model_comparison_combined", union_all(reports))


def rare_category_effects(
    spark: SparkSession, data_dir: str, rare_below: int = MIN_LEAF_SIZE
) -> DataFrame:
    """Test whether conversion rates vary more than chance across categories with few training leads, such as owners."""
    train, _ = _load_train_test(spark, data_dir)
    return rare_categories.compute_rare_category_effects(train, rare_below)


def cross_validate_models(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime.date = DEFAULT_AS_OF,
    classifiers: Classifiers = LEAD_TABLE_CANDIDATES,
) -> DataFrame:
    """Rank three classifiers by five-fold cross-validation, using only features from the lead table."""
    rows = _lead_table_inputs(read_raw(spark, data_dir, LEADS), as_of)
    return selection.cross_validate(rows, LEAD_TABLE_FEATURE_SET, classifiers)


def compare_model_with_rule_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
    classifiers: Classifiers = LEAD_TABLE_CANDIDATES,
) -> DataFrame:
    """Refit and evaluate the best cross-validated model, and join its probability to each lead's rule score."""
    leads = read_raw(spark, data_dir, LEADS)
    rows = _lead_table_inputs(leads, as_of)
    cv_results, rule_scored_leads = run_concurrently(
        spark,
        [
            partial(
                selection.cross_validate, rows, LEAD_TABLE_FEATURE_SET, classifiers
            ),
            partial(_score_leads_by_rules, leads),
        ],
    )
    best_model_name = cv_results.filter("place = 1").first().model
    model = classifiers[best_model_name].fit(
        TrainingSet.of(rows.filter(IS_TRAIN), LEAD_TABLE_FEATURE_SET)
    )
    predictions = model.predict(rows)
    scores = checkpoint(
        project(
            predictions,
            LEAD_ID,
            LABEL,
            "split",
            model=literal(best_model_name),
            score="probability",
        )
    )
    OutputWriter(spark, output_dir).reports(
        {
            "test_metrics": partial(
                score_metrics, scores.filter(IS_TEST), groups=["model"]
            ),
            "classification_report": partial(
                evaluation.classification_report, scores.filter(IS_TEST)
            ),
            "top_inputs": partial(selection.top_inputs, spark, model),
            "rule_scored_leads": partial(rule_scored_leads.orderBy, "rank"),
        }
    )
    rule_scores = rule_scored_leads.select(LEAD_ID, "priority_score", "priority_bucket")
    return scores.withColumnRenamed("score", "model_probability").join(
        rule_scores, LEAD_ID
    )


def _load_train_test(
    spark: SparkSession, data_dir: str
) -> tuple[TrainingSet, DataFrame]:
    features = split_features(spark, data_dir)
    return TrainingSet.of(
        features.filter(IS_TRAIN), CANONICAL_FEATURE_SET
    ), features.filter(IS_TEST)


def _infer_feature_set(table: DataFrame) -> FeatureSet:
    features = table.drop(LEAD_ID, CONVERTED, *SCORECARD_COLUMNS)
    return FeatureSet(numeric_columns(features), text_columns(features))


def _lead_table_inputs(leads: DataFrame, as_of: datetime.date) -> DataFrame:
    features = build_contact_features(leads, as_of).fillna(
        MISSING_CATEGORY, list(CONTACT_CATEGORICAL_FEATURES)
    )
    return checkpoint(
        features.join(
            stratified_split(training_labels(leads), LEAD_TABLE_TEST_FRACTION), LEAD_ID
        )
    )


def _score_leads_by_rules(leads: DataFrame) -> DataFrame:
    """Apply the rule scorecard using only the features available in the lead table: status and source."""
    available_features = ("status", "lead_source")
    return checkpoint(
        scorecards.rank_by_rules(
            fill_missing_features(project(leads, *available_features, lead_id="id")),
            [LEAD_ID],
            only=available_features,
        )
    )
