"""Named classifier configurations, and model selection on a holdout set or by cross-validation.

Training consists of many short Spark jobs, so independent models are fitted concurrently.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from leadsieve.columns import LABEL, LEAD_ID
from leadsieve.errors import UnusableModelError
from leadsieve.functions.expressions import with_columns, literal, project, aggregate_by
from leadsieve.models.linear import LinearModel
from leadsieve.models.logistic import Logistic
from leadsieve.models.outside import OutsideModel
from leadsieve.models.preprocessing import FeatureSet
from leadsieve.models.training_set import TrainingSet
from leadsieve.models.trees import Boosting, Forest, TreeModel
from leadsieve.operators.cleaning import union_all
from leadsieve.operators.evaluation import (
    LIFT_SORT_METRICS,
    build_leaderboard,
    score_metrics,
)
from leadsieve.operators.splitting import IS_TEST, IS_TRAIN
from leadsieve.runtime import checkpoint, run_concurrently
from leadsieve.sources.tables import create_local_table, read_table

TrainedModel = LinearModel | TreeModel
Model = TrainedModel | OutsideModel
Classifiers = Mapping[str, Logistic | Forest | Boosting]

NUM_FOLDS = 5
NUM_TOP_INPUTS = 15

BOOSTED_CLASSIFIERS: Classifiers = {
    "boosted_depth_5": Boosting(depth=5, sample=0.8, trees_at_once=5),
    "boosted_depth_6": Boosting(depth=6, trees_at_once=6),
}
BENCHMARK_CLASSIFIERS: Classifiers = {
    "logistic_regression": Logistic(),
    "random_forest": Forest(),
    **BOOSTED_CLASSIFIERS,
}

# Smaller models without class weights, since the lead table alone has few features.
LEAD_TABLE_CANDIDATES: Classifiers = {
    "logistic_regression": Logistic(balanced=False),
    "random_forest": Forest(trees=100, balanced=False),
    "gradient_boosting": Boosting(trees=100, depth=3, learning_rate=0.1),
}


class ModelComparison(NamedTuple):
    report: DataFrame
    best: TrainedModel
    term_count: int
    test_count: int


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the model at ``path``: a tree or linear model saved by this library, or any fitted MLlib pipeline."""
    model = TreeModel.load(spark, path) or OutsideModel.load(spark, path)
    return model or LinearModel.from_table(read_table(spark, path))


def fit_all(
    training_set: TrainingSet, classifiers: Classifiers
) -> dict[str, TrainedModel]:
    """Fit all classifiers concurrently on the same training set, with shared preprocessing."""
    models = run_concurrently(
        training_set.rows.sparkSession,
        (partial(clf.fit, training_set) for clf in classifiers.values()),
    )
    return dict(zip(classifiers, models, strict=True))


def predict_all(models: Mapping[str, Model], rows: DataFrame) -> DataFrame:
    """Return one (model, lead_id, label, probability) row per model and lead."""
    return union_all(
        model.predict(rows).selectExpr(
            f"{literal(name)} AS model", LEAD_ID, LABEL, "probability"
        )
        for name, model in models.items()
    )


def compare(
    split_df: DataFrame,
    features: FeatureSet,
    classifiers: Classifiers = BENCHMARK_CLASSIFIERS,
    sort_by: Sequence[str] = LIFT_SORT_METRICS,
) -> ModelComparison:
    """Fit on the train split of a materialized DataFrame and rank the models by ``sort_by`` on its test split."""
    training_set = TrainingSet.of(split_df.filter(IS_TRAIN), features)
    models = fit_all(training_set, classifiers)
    scores_df = with_columns(
        predict_all(models, split_df.filter(IS_TEST)), score="probability"
    )
    report_df = checkpoint(
        build_leaderboard(score_metrics(scores_df, groups=["model"]), sort_by, "model")
    )
    best_row = report_df.filter("place = 1").first()
    if best_row is None:
        raise UnusableModelError(
            "There are too few leads to hold any out for a comparison"
        )
    return ModelComparison(
        report_df.drop("n"),
        models[best_row.model],
        training_set.preprocessing.term_count,
        best_row.n,
    )


def cross_validate(
    rows: DataFrame,
    features: FeatureSet,
    classifiers: Classifiers = LEAD_TABLE_CANDIDATES,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Rank classifiers by mean ROC AUC across folds, refitting the preprocessing for each fold.

    ``rows`` must be materialized and include each lead's ``position`` within its label, which stratifies the folds.
    """

    def score_fold(fold: int) -> DataFrame:
        in_fold = f"position % {folds} = {fold}"
        models = fit_all(
            TrainingSet.of(rows.filter(f"NOT {in_fold}"), features), classifiers
        )
        predictions_df = predict_all(models, rows.filter(in_fold))
        return checkpoint(
            project(
                predictions_df,
                "model",
                LEAD_ID,
                LABEL,
                fold=str(fold),
                score="probability",
            )
        )

    scores_df = union_all(
        run_concurrently(
            rows.sparkSession, (partial(score_fold, fold) for fold in range(folds))
        )
    )
    fold_metrics_df = score_metrics(scores_df, groups=["model", "fold"])
    summary_df = aggregate_by(
        fold_metrics_df, "model", mean_auc="avg(roc_auc)", std_auc="stddev_pop(roc_auc)"
    )
    return build_leaderboard(summary_df, ["mean_auc"], "model")


def compare_depths(
    split_df: DataFrame,
    features: FeatureSet,
    forest: Forest,
    depths: Sequence[int | None],
) -> DataFrame:
    """Return the forest size and the train and test ROC AUC for each depth limit (null means unlimited).

    Forests are fitted sequentially so that the memory bound of a single fit also holds for the whole comparison.
    """
    training_set = TrainingSet.of(split_df.filter(IS_TRAIN), features)
    size_stats = []
    score_dfs = []
    for index, candidate in enumerate(replace(forest, depth=depth) for depth in depths):
        model = candidate.fit(training_set)
        max_depth = max(tree.depth for tree in model.ensemble.trees)
        size_stats.append(
            (
                index,
                candidate.depth,
                max_depth,
                candidate.leaf_size_for(training_set.size),
                model.ensemble.totalNumNodes,
            )
        )
        predictions_df = project(
            model.predict(split_df),
            LEAD_ID,
            LABEL,
            "split",
            number=str(index),
            score="probability",
        )
        score_dfs.append(checkpoint(predictions_df))
    auc_exprs = {
        f"{name}_auc": f"max(IF(split = '{name}', roc_auc, NULL))"
        for name in ("train", "test")
    }
    auc_df = aggregate_by(
        score_metrics(union_all(score_dfs), groups=["number", "split"]),
        "number",
        **auc_exprs,
    )
    ddl = "number int, depth_limit int, deepest_tree int, leaf_size int, node_count bigint"
    return (
        create_local_table(split_df.sparkSession, size_stats, ddl)
        .join(auc_df, "number")
        .drop("number")
    )


def top_inputs(
    spark: SparkSession, model: TrainedModel, size: int = NUM_TOP_INPUTS
) -> DataFrame:
    """Return (place, term, weight) for the features with the largest absolute coefficient or importance."""
    ranked = sorted(model.weights().items(), key=lambda item: (-abs(item[1]), item[0]))[
        :size
    ]
    rows = [(rank, term, weight) for rank, (term, weight) in enumerate(ranked, start=1)]
    return create_local_table(spark, rows, "place int, term string, weight double")
