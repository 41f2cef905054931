import itertools
import math
from dataclasses import replace

import numpy as np
import pytest

from leadsieve.errors import MissingColumnError, UnusableModelError
from leadsieve.functions.expressions import with_columns, project
from leadsieve.models import newton, selection
from leadsieve.models.logistic import MAX_CORE_TERMS, Logistic
from leadsieve.models.preprocessing import FeatureSet
from leadsieve.models.rare_categories import FOLD_EXPR, SMOOTHING_LEADS
from leadsieve.models.shapley import compute_tree_shapley_values
from leadsieve.models.training_set import TrainingSet
from leadsieve.models.trees import VECTOR_COLUMN, Boosting, Forest, TreeInputs
from leadsieve.operators.splitting import IS_TEST, IS_TRAIN
from leadsieve.plans.inputs import split_features
from tests.exact_models import exact_auc, exact_logistic
from tests.support import collect_sorted_rows

CLASSIFIERS = {
    "logistic": Logistic(),
    "forest": Forest(trees=20),
    "boosted": Boosting(trees=15, depth=3, learning_rate=0.3, sample=0.8),
}


def compute_auc(model, df):
    predictions = model.predict(df).toPandas()
    return exact_auc(predictions["label"], predictions["probability"])


@pytest.fixture(scope="module")
def split(spark, medium_dir):
    return split_features(spark, medium_dir)


@pytest.fixture(scope="module")
def with_gifted_owners(split):
    """Spread leads evenly over 200 owners, half of whom convert most of their leads.

    The `stranger` column is a noise feature with 200 categories and no effect on the label.
    """
    return with_columns(
        split,
        lead_owner_id="string(pmod(xxhash64(lead_id), 200))",
        stranger="string(pmod(xxhash64(1, lead_id), 200))",
        label="IF(pmod(hash(pmod(xxhash64(lead_id), 200)), 2) = 0 AND pmod(hash(lead_id), 10) < 7, 1, label)",
    )


@pytest.fixture(scope="module")
def models(split):
    return selection.fit_all(
        TrainingSet.of(split.where(IS_TRAIN), FeatureSet()), CLASSIFIERS
    )


@pytest.mark.parametrize(
    ("owner", "fewest_terms"),
    [
        ("lead_owner_id", 300),
        ("concat(lead_owner_id, pmod(xxhash64(lead_id), 12))", 2_000),
    ],
    ids=["given owners", "thousands of owners"],
)
def test_logistic_fit_converges_to_exact_optimum(spark, split, owner, fewest_terms):
    split = with_columns(split, lead_owner_id=owner)
    tolerance = 1e-5
    model = Logistic().fit(TrainingSet.of(split.where(IS_TRAIN), FeatureSet()))
    assert len(model.terms) > fewest_terms
    predictions = model.predict(split).toPandas()
    coefficients, probabilities = exact_logistic(
        predictions, predictions["split"] == "train", FeatureSet()
    )
    fitted_coefficients = {term.term: term.coefficient for term in model.terms}
    assert fitted_coefficients == pytest.approx(coefficients.to_dict(), abs=tolerance)
    assert (predictions["probability"] - probabilities).abs().quantile(
        0.999
    ) < tolerance / 10
    top_rows = selection.top_inputs(spark, model, 3).collect()
    assert [row.term for row in top_rows] == list(
        coefficients.drop("intercept").abs().nlargest(3).index
    )


def test_high_cardinality_features_are_fitted_without_full_hessian(split, monkeypatch):
    pass_results = []
    original_summed = newton.LogLoss._summed
    monkeypatch.setattr(
        newton.LogLoss,
        "_summed",
        lambda *args: pass_results.append(original_summed(*args)) or pass_results[-1],
    )
    monkeypatch.setattr("leadsieve.models.logistic.ROWS_PER_TASK", 2_000)
    split = with_columns(
        split,
        city="string(pmod(xxhash64(lead_id), 400))",
        team="string(pmod(hash(lead_owner_id), 150))",
    )
    features = FeatureSet(
        ["task_count", "lead_age_days"], ["status", "lead_owner_id", "city", "team"]
    )
    model = Logistic().fit(TrainingSet.of(split.where(IS_TRAIN), features))
    leads_pdf = split.toPandas()
    coefficients, _ = exact_logistic(leads_pdf, leads_pdf["split"] == "train", features)
    assert {term.term: term.coefficient for term in model.terms} == pytest.approx(
        coefficients.to_dict(), abs=1e-5
    )
    assert all(
        num_vectors <= MAX_CORE_TERMS and width == len(model.terms)
        for num_vectors, width in map(np.shape, pass_results)
    )
    assert (
        0
        < sum(len(sums) == newton.SLOPES + 1 for sums in pass_results)
        < len(model.terms) / 10
    )


def test_small_model_takes_one_pass_per_newton_step(split, monkeypatch):
    monkeypatch.setattr(
        newton.LogLoss,
        "hessian_times",
        lambda *_: pytest.fail("a step took a further pass"),
    )
    split = with_columns(
        split,
        city="string(pmod(xxhash64(lead_id), 90))",
        team="string(pmod(hash(lead_id), 90))",
    )
    features = FeatureSet(["task_count", "lead_age_days"], ["status", "city", "team"])
    model = Logistic().fit(TrainingSet.of(split.where(IS_TRAIN), features))
    leads_pdf = split.toPandas()
    coefficients, _ = exact_logistic(leads_pdf, leads_pdf["split"] == "train", features)
    assert {term.term: term.coefficient for term in model.terms} == pytest.approx(
        coefficients.to_dict(), abs=1e-5
    )


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_each_model_exceeds_minimum_auc_on_test_set(split, models, name):
    predictions = models[name].predict(split.where(IS_TEST)).toPandas()
    assert list(predictions) == [
        *split.columns,
        *(["logit"] if name == "logistic" else []),
        "probability",
    ]
    assert predictions["probability"].between(0, 1).all()
    assert exact_auc(predictions["label"], predictions["probability"]) > 0.7


def test_save_overwrites_previous_model_and_preserves_predictions(
    spark, split, models, tmp_path
):
    edge_df = with_columns(
        split.where(IS_TEST),
        status="IF(label = 1, 'never seen', NULL)",
        lead_age_days="bigint(NULL)",
    )
    for name in ("forest", "boosted", "logistic"):
        models[name].save(spark, str(tmp_path))
        loaded = selection.load_model(spark, str(tmp_path))
        before, after = (
            collect_sorted_rows(model.predict(edge_df), "lead_id", "probability")
            for model in (models[name], loaded)
        )
        assert before == after and all(
            0 <= probability <= 1 for _, probability in after
        )


def test_logistic_fit_raises_when_not_converged(split, monkeypatch):
    monkeypatch.setattr(newton, "MAX_STEPS", 1)
    with pytest.raises(UnusableModelError, match="not converged"):
        Logistic().fit(TrainingSet.of(split, FeatureSet(["task_count"], ["status"])))


def test_random_owners_get_negligible_feature_importance(spark, split):
    noise_expr = "IF(pmod(hash(lead_id), 2) = 0, pmod(xxhash64(lead_id), 8), pmod(xxhash64(lead_id), 300))"
    training = TrainingSet.of(
        with_columns(split.where(IS_TRAIN), lead_owner_id=f"string({noise_expr})"),
        FeatureSet(),
    )
    model = Forest(trees=50).fit(training)
    top_terms = [row.term for row in selection.top_inputs(spark, model, 10).collect()]
    assert any(term.startswith("cat__status_") for term in top_terms) and not any(
        "lead_owner_id" in term for term in top_terms
    )
    owner_weights = [
        weight
        for term, weight in model.weights().items()
        if term.startswith("cat__lead_owner_id_")
    ]
    assert len(owner_weights) == 8 and sum(owner_weights) < 0.02


def test_trees_learn_effect_of_rare_owners_through_target_encoding(
    spark, with_gifted_owners, tmp_path
):
    train_df = with_gifted_owners.where(IS_TRAIN)
    test_df = with_gifted_owners.where(IS_TEST)
    tree_classifiers = {name: CLASSIFIERS[name] for name in ("forest", "boosted")}
    baselines, owner_models = (
        selection.fit_all(
            TrainingSet.of(
                train_df,
                FeatureSet(["task_count"], ["status", "stranger", *owner_cols]),
            ),
            tree_classifiers,
        )
        for owner_cols in ([], ["lead_owner_id"])
    )
    for name, model in owner_models.items():
        assert (
            list(model.inputs.lifts) == ["lead_owner_id"]
            and not baselines[name].inputs.lifts
        )
        assert (
            selection.top_inputs(spark, model, 1).first().term == "lift__lead_owner_id"
        )
        model.save(spark, str(tmp_path))
        assert (
            compute_auc(selection.load_model(spark, str(tmp_path)), test_df)
            > compute_auc(baselines[name], test_df) + 0.1
        )
    unseen_pdf = (
        owner_models["forest"]
        .predict(with_columns(test_df, lead_owner_id="IF(label = 1, 'new', NULL)"))
        .toPandas()
    )
    assert unseen_pdf["probability"].between(0, 1).all()


def test_training_lift_uses_only_out_of_fold_labels(with_gifted_owners):
    training = TrainingSet.of(
        with_gifted_owners.where(IS_TRAIN),
        FeatureSet(["task_count"], ["lead_owner_id"]),
    )
    inputs = TreeInputs.fit(training, training, leaf_size=100)
    for is_training in (True, False):
        leads_pdf = with_columns(
            inputs.apply(training.rows, is_training), fold=FOLD_EXPR
        ).toPandas()
        for fold, fold_pdf in leads_pdf.groupby("fold"):
            encoding_pdf = (
                leads_pdf[leads_pdf["fold"] != fold] if is_training else leads_pdf
            )
            residuals = (encoding_pdf["label"] - encoding_pdf["label"].mean()).groupby(
                encoding_pdf["lead_owner_id"]
            )
            expected = fold_pdf["lead_owner_id"].map(
                residuals.sum() / (residuals.size() + SMOOTHING_LEADS)
            )
            assert [vector[-1] for vector in fold_pdf[VECTOR_COLUMN]] == pytest.approx(
                list(expected)
            )


def test_fully_grown_forest_fits_training_data_and_respects_max_nodes(split):
    training = TrainingSet.of(split.where(IS_TRAIN), FeatureSet())
    forest = Forest(trees=8, depth=None, leaf_size=1)
    unbounded = forest.fit(training)
    bounded = replace(forest, max_nodes=800, split_memory_mb=1).fit(training)
    assert bounded.ensemble.totalNumNodes <= 800 < unbounded.ensemble.totalNumNodes
    assert min(tree.depth for tree in unbounded.ensemble.trees) > 15
    assert (
        compute_auc(unbounded, split.where(IS_TRAIN))
        > 0.95
        > compute_auc(bounded, split.where(IS_TRAIN))
    )


def test_max_leads_trains_on_deterministic_stratified_sample_and_scores_all_leads(
    split,
):
    training = TrainingSet.of(split.where(IS_TRAIN), FeatureSet())
    sample = collect_sorted_rows(
        training.at_most(1_000, seed=42).rows, "lead_id", "label", "balanced_weight"
    )
    assert (len(sample), sum(row[1] for row in sample)) == (
        1_000,
        round(training.positives / 4),
    )
    assert sum(label * weight for _, label, weight in sample) == pytest.approx(500)
    classifier = Boosting(trees=3, depth=2, sample=0.8, max_leads=1_000)
    first, second = (
        classifier.fit(dataset)
        for dataset in (training, replace(training, rows=training.rows.repartition(7)))
    )
    predictions = collect_sorted_rows(first.predict(split), "lead_id", "probability")
    assert len(predictions) == 5_000 and predictions == collect_sorted_rows(
        second.predict(split), "lead_id", "probability"
    )
    assert replace(classifier, leaf_size=501).fit(training).ensemble.totalNumNodes == 3


def test_training_requires_label_column_with_both_classes(split):
    with pytest.raises(UnusableModelError, match="both"):
        TrainingSet.of(split.where("label = 1"), FeatureSet())
    with pytest.raises(MissingColumnError, match="label"):
        TrainingSet.of(split.drop("label"), FeatureSet())


def test_training_handles_constant_and_all_null_features(spark):
    df = project(
        spark.range(200),
        lead_id="id",
        label="int(id >= 150)",
        x="id",
        same="1",
        none="int(NULL)",
        blank="string(NULL)",
    )
    small_leaf_trees = {
        name: replace(clf, leaf_size=5)
        for name, clf in CLASSIFIERS.items()
        if name != "logistic"
    }
    models = selection.fit_all(
        TrainingSet.of(df, FeatureSet(["x", "same", "none"], ["blank"])),
        CLASSIFIERS | small_leaf_trees,
    )
    predictions = selection.predict_all(models, df).toPandas()
    assert all(
        exact_auc(group["label"], group["probability"]) > 0.97
        for _, group in predictions.groupby("model")
    )


@pytest.mark.parametrize(
    "trees",
    [Forest(trees=3, depth=5), Boosting(trees=3, depth=4)],
    ids=["forest", "boosted"],
)
def test_shapley_values_match_brute_force_permutations(spark, split, tmp_path, trees):
    split = with_columns(split, status="IF(status = 'Qualified', status, 'other')")
    features = FeatureSet(["task_count", "lead_age_days"], ["status"])
    model = trees.fit(TrainingSet.of(split.where(IS_TRAIN), features))
    model.ensemble.save(str(tmp_path / "trees"))
    node_rows = spark.read.parquet(str(tmp_path / "trees/data")).collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}
    is_forest = isinstance(trees, Forest)

    def compute_expected_output(tree_id, node, coalition):
        if node.leftChild < 0:
            counts = node.impurityStats
            return (
                counts[1] / sum(counts) / 3
                if is_forest
                else 2 * tree_weights[tree_id] * node.prediction
            )
        children = [nodes[tree_id, node.leftChild], nodes[tree_id, node.rightChild]]
        if node.split.featureIndex in coalition:
            goes_right = (
                coalition[node.split.featureIndex]
                > node.split.leftCategoriesOrThreshold[0]
            )
            return compute_expected_output(tree_id, children[goes_right], coalition)
        covers = [
            sum(child.impurityStats) if is_forest else child.rawCount
            for child in children
        ]
        return np.average(
            [compute_expected_output(tree_id, child, coalition) for child in children],
            weights=covers,
        )

    tree_weights = model.ensemble.treeWeights
    leads_df = split.where(IS_TEST).orderBy("lead_id").limit(8)
    actual = {
        (row.lead_id, row.term): row
        for row in compute_tree_shapley_values(model, leads_df).collect()
    }
    assert len(actual) == 8 * 4
    for lead in model.inputs.apply(model.predict(leads_df)).collect():
        expected_values = np.zeros(4)
        for order in itertools.permutations(range(4)):
            coalitions = (
                {index: float(lead[VECTOR_COLUMN][index]) for index in order[:size]}
                for size in range(5)
            )
            outputs = [
                sum(
                    compute_expected_output(tree_id, nodes[tree_id, 0], coalition)
                    for tree_id in range(3)
                )
                for coalition in coalitions
            ]
            expected_values[list(order)] += np.diff(outputs) / 24
        lead_rows = [actual[lead.lead_id, term] for term in model.inputs.names]
        assert [row.shapley_value for row in lead_rows] == pytest.approx(
            expected_values, abs=1e-12
        )
        assert lead_rows[0].base_value + expected_values.sum() == pytest.approx(
            lead_rows[0].model_output
        )
        logit = -math.log(1 / lead.probability - 1)
        assert lead_rows[0].model_output == pytest.approx(
            lead.probability if is_forest else logit
        )
