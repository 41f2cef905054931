import uuid
from dataclasses import replace

import numpy as np
import pytest

from leadsieve.functions.expressions import project
from leadsieve.models import boosting as boosting_module
from leadsieve.models.boosting import StaggeredBoosting
from leadsieve.models.preprocessing import FeatureSet
from leadsieve.models.selection import BOOSTED_CLASSIFIERS, load_model
from leadsieve.models.training_set import TrainingSet
from leadsieve.models.trees import VECTOR_COLUMN, Boosting, TreeModel
from leadsieve.runtime import checkpoint
from tests.exact_models import exact_auc
from tests.support import collect_sorted_rows


def predict_probabilities(model, training):
    return np.array(
        [
            row[1]
            for row in collect_sorted_rows(
                model.predict(training.rows), "lead_id", "probability"
            )
        ]
    )


@pytest.fixture(scope="module")
def training(spark):
    df = project(
        spark.range(0, 2_000, 1, 2),
        lead_id="id",
        age="pmod(hash(id, 1), 500)",
        calls="pmod(hash(id, 2), 6)",
        status="string(pmod(hash(id, 3), 5))",
        label="int(pmod(hash(id, 4), 100) < age / 20 + IF(status = '3', 12, 2) * calls)",
    )
    return TrainingSet.of(checkpoint(df), FeatureSet(["age", "calls"], ["status"]))


@pytest.fixture(scope="module")
def staggered(spark, training):
    """Fit 12 trees with the depth-6 preset and return the model and the number of Spark jobs used."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        model = replace(
            BOOSTED_CLASSIFIERS["boosted_depth_6"],
            trees=12,
            leaf_size=20,
            checkpoint_trees=1,
        ).fit(training)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return model, len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_deep_trees_need_fewer_spark_jobs_than_tree_levels(training, staggered):
    model, job_count = staggered
    assert [tree.depth for tree in model.ensemble.trees] == [
        6
    ] * 12 and job_count < 4 * 12
    assert model.ensemble.treeWeights == [1, *[0.05] * 11]
    predictions = model.predict(training.rows).toPandas()
    assert exact_auc(predictions["label"], predictions["probability"]) > 0.75


def test_staggered_model_supports_save_load_and_feature_importances(
    spark, training, staggered, tmp_path
):
    model, _ = staggered
    model.save(spark, str(tmp_path))
    assert (
        predict_probabilities(load_model(spark, str(tmp_path)), training)
        == predict_probabilities(model, training)
    ).all()
    weights = model.weights()
    assert set(sorted(weights, key=weights.get)[-3:]) == {
        "num__age",
        "num__calls",
        "cat__status_3",
    }


def test_sequential_boosting_matches_mllib(training):
    params = {
        "trees": 4,
        "depth": 3,
        "learning_rate": 0.3,
        "sample": 1.0,
        "leaf_size": 50,
        "seed": 42,
    }
    expected = Boosting(**params).fit(training)
    leads = training.lay_out(
        expected.inputs.apply(training.rows, is_training=True), 700
    )
    estimator = StaggeredBoosting(**params, checkpoint_trees=2, trees_at_once=1)
    actual = estimator.fit(leads, VECTOR_COLUMN, expected.inputs.columns)
    assert actual.totalNumNodes == expected.ensemble.totalNumNodes
    assert predict_probabilities(
        TreeModel(expected.inputs, actual), training
    ) == pytest.approx(predict_probabilities(expected, training), abs=1e-6)
    assert TreeModel(expected.inputs, actual).weights() == pytest.approx(
        expected.weights(), abs=1e-6
    )


def test_one_hot_indicators_are_grouped_into_one_column(staggered):
    assert staggered[0].inputs.columns == [range(1), range(1, 2), range(2, 7)]


def test_subsampling_preset_is_staggered_and_deterministic_per_seed(training):
    estimator = replace(BOOSTED_CLASSIFIERS["boosted_depth_5"], trees=3, depth=2)
    baseline, same_seed, other_seed = (
        predict_probabilities(replace(estimator, seed=seed).fit(training), training)
        for seed in (42, 42, 1)
    )
    assert (
        estimator.trees_at_once > 1
        and (baseline == same_seed).all()
        and (baseline != other_seed).any()
    )


def test_bundling_low_cardinality_columns_does_not_change_predictions(
    training, monkeypatch
):
    captured_bundles = []
    original_bundles_fn = boosting_module._bundles
    monkeypatch.setattr(
        boosting_module,
        "_bundles",
        lambda sizes: captured_bundles.append(original_bundles_fn(sizes))
        or captured_bundles[-1],
    )
    estimator = replace(BOOSTED_CLASSIFIERS["boosted_depth_5"], trees=4, leaf_size=20)
    bundled_probabilities = predict_probabilities(estimator.fit(training), training)
    monkeypatch.setattr(boosting_module, "BUNDLE_BINS", 1)
    monkeypatch.setattr(boosting_module, "ROWS_AT_ONCE", 7)
    assert (
        predict_probabilities(estimator.fit(training), training)
        == bundled_probabilities
    ).all()
    assert list(map(len, captured_bundles)) == [2, 3]
