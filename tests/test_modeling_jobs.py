"""Tests for the classifier comparison jobs. These use small ensembles; tree model quality is tested elsewhere."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from leadsieve.columns import CONTEXT_FEATURES, DAY_COUNTS, TASK_COUNTS
from leadsieve.models.linear import LinearModel
from leadsieve.models.logistic import Logistic
from leadsieve.models.preprocessing import FeatureSet
from leadsieve.models.selection import load_model
from leadsieve.models.terms import Term
from leadsieve.models.trees import Boosting, Forest
from leadsieve.operators.splitting import IS_TEST
from leadsieve.plans import modeling, preparation, validation
from leadsieve.plans.inputs import split_features
from leadsieve.plans.sql import with_dependencies
from tests.exact_models import exact_auc, exact_logistic
from tests.support import read_report, collect_sorted_rows, run_sql

SMALL_TREE_CLASSIFIERS = {
    "forest": Forest(trees=5, depth=3, leaf_size=10),
    "stumps": Boosting(trees=2, depth=1, leaf_size=10),
}


def load_with_split(table: str, data_dir: str):
    return run_sql(
        with_dependencies(f"FROM {table} JOIN stratified_split USING (lead_id)"),
        data_dir,
    ).to_pandas()


def test_saved_best_model_reproduces_top_ranked_auc(spark, small_dir, tmp_path):
    report = (
        modeling.compare_models(spark, small_dir, str(tmp_path), SMALL_TREE_CLASSIFIERS)
        .orderBy("place")
        .collect()
    )
    best_model = load_model(spark, str(tmp_path / "best_model"))
    test_pdf = best_model.predict(
        split_features(spark, small_dir).where(IS_TEST)
    ).toPandas()
    assert report[0].top_10_lift >= report[1].top_10_lift
    assert report[0].roc_auc == pytest.approx(
        exact_auc(test_pdf["label"], test_pdf["probability"])
    )
    assert len(read_report(tmp_path / "model_comparison")) == 2


def test_compare_models_on_table_excludes_leakage_columns(spark, small_dir, tmp_path):
    preparation.build_lead_master(spark, small_dir, str(tmp_path), keep_personal=True)
    report_df = modeling.compare_models_on_table(
        spark, str(tmp_path / "lead_master"), str(tmp_path), SMALL_TREE_CLASSIFIERS
    )
    assert report_df.orderBy("place").toPandas()["roc_auc"].is_monotonic_decreasing
    features = load_model(spark, str(tmp_path / "best_model")).inputs.features
    assert set(features.categories) == {
        *CONTEXT_FEATURES,
        "lead_owner_id",
        "owner_department",
    }
    assert set(features.numbers) == {*TASK_COUNTS, *DAY_COUNTS, "owner_is_active"}
    train_pdf = load_with_split("model_ready", small_dir).query("split == 'train'")
    term_count = (
        len(features.numbers) + train_pdf[list(features.categories)].nunique().sum()
    )
    assert {(row.term_count, row.test_count) for row in report_df.collect()} == {
        (term_count, 100)
    }


def test_ablation_variants_differ_only_in_owner_feature(spark, medium_dir, tmp_path):
    report = modeling.owner_feature_ablation(
        spark, medium_dir, str(tmp_path), {"logistic": Logistic()}
    ).collect()
    leads_pdf = load_with_split("model_ready", medium_dir)
    is_train = leads_pdf["split"] == "train"
    assert len(report) == len(read_report(tmp_path / "model_comparison_combined")) == 2
    for row in report:
        owner_cols = ["lead_owner_id"] if row.dataset == "with_owner" else []
        features = FeatureSet(
            [*TASK_COUNTS, *DAY_COUNTS],
            [*CONTEXT_FEATURES, "owner_department", *owner_cols],
        )
        coefficients, probabilities = exact_logistic(leads_pdf, is_train, features)
        assert row.roc_auc == pytest.approx(
            exact_auc(leads_pdf["label"][~is_train], probabilities[~is_train]), rel=1e-3
        )
        best_model = load_model(spark, str(tmp_path / f"best_model_{row.dataset}"))
        assert {term.term for term in best_model.terms} == set(coefficients.index)


@pytest.mark.parametrize(
    "gifted_share", [0, 0.5], ids=["random owners", "planted effect"]
)
def test_ablation_detects_owner_effect_in_tree_models_only_when_present(
    spark, medium_dir, tmp_path, gifted_share
):
    # Synthetic owners: none has enough leads to fill a leaf, and the high performers (gifted_share) convert most leads.
    is_won = f"hash(id) % 300 < 300 * {gifted_share} AND hash(id || '!') % 10 < 7"
    replacements = f"'owner ' || hash(id) % 300 AS owner_id, IF({is_won}, 'true', is_converted) AS is_converted"
    pq.write_table(
        run_sql(f"SELECT * REPLACE ({replacements}) FROM crm_leads", medium_dir),
        tmp_path / "crm_leads.parquet",
    )
    for file_name in ("crm_tasks.parquet", "crm_users.parquet"):
        shutil.copyfile(f"{medium_dir}/{file_name}", tmp_path / file_name)
    classifiers = {
        "logistic": Logistic(),
        "forest": Forest(trees=40),
        "boosted": Boosting(trees=12, learning_rate=0.2),
    }
    report_pdf = modeling.owner_feature_ablation(
        spark, str(tmp_path), classifiers=classifiers
    ).toPandas()
    aucs = report_pdf.pivot(index="model", columns="dataset", values="roc_auc")
    auc_gains = aucs["with_owner"] - aucs["no_owner"]
    assert auc_gains.min() > 0.08 if gifted_share else auc_gains.max() < 0.005
    assert (aucs >= aucs.loc["logistic"] - 0.07).all(axis=None)


def test_cross_validation_matches_exact_per_fold_fits(spark, medium_dir):
    metrics = modeling.cross_validate_models(
        spark, medium_dir, classifiers={"only": Logistic(balanced=False)}
    ).first()
    leads_pdf = load_with_split("lead_contact_features", medium_dir).fillna("missing")
    aucs = []
    for fold in range(5):
        in_fold = leads_pdf["position"] % 5 == fold
        _, probabilities = exact_logistic(
            leads_pdf, ~in_fold, modeling.LEAD_TABLE_FEATURE_SET, balanced=False
        )
        aucs.append(exact_auc(leads_pdf["label"][in_fold], probabilities[in_fold]))
    assert (metrics.mean_auc, metrics.std_auc) == pytest.approx(
        (np.mean(aucs), np.std(aucs)), abs=5e-4
    )


def test_refitted_best_model_is_reported_alongside_rule_score(
    spark, small_dir, tmp_path
):
    candidates = {
        "forest": SMALL_TREE_CLASSIFIERS["forest"],
        "guess": Forest(trees=1, depth=0),
    }
    scored_pdf = modeling.compare_model_with_rule_score(
        spark, small_dir, str(tmp_path), classifiers=candidates
    ).toPandas()
    test_pdf = scored_pdf[scored_pdf["split"] == "test"]
    exported_rows = read_report(tmp_path / "rule_scored_leads")
    assert (len(scored_pdf), set(scored_pdf["model"]), len(test_pdf)) == (
        500,
        {"forest"},
        pytest.approx(125, abs=1),
    )
    reported_auc = float(read_report(tmp_path / "test_metrics")[0]["roc_auc"])
    assert reported_auc == pytest.approx(
        exact_auc(test_pdf["label"], test_pdf["model_probability"])
    )
    scores_by_lead = dict(zip(scored_pdf["lead_id"], scored_pdf["priority_score"]))
    assert {
        row["lead_id"]: float(row["priority_score"]) for row in exported_rows
    } == scores_by_lead
    assert (
        exported_rows[0]["status"].lower(),
        exported_rows[0]["lead_source"].lower(),
    ) == ("qualified", "partner referral")
    max_score = 35 * (0.75 * 0.9 + 0.25 * 0.55) + 30 * 0.499 + 35 * 0.501
    assert float(exported_rows[0]["priority_score"]) == pytest.approx(max_score)
    assert len(read_report(tmp_path / "classification_report")) == 4 and read_report(
        tmp_path / "top_inputs"
    )


def test_tree_importances_are_normalized_and_sorted_descending(spark, small_dir):
    result_pdf = modeling.tree_feature_importance(
        spark, small_dir, size=99, trees=SMALL_TREE_CLASSIFIERS["forest"]
    ).toPandas()
    assert list(result_pdf["place"]) == list(
        range(1, len(result_pdf) + 1)
    ) and "cat__status_Open" in set(result_pdf["term"])
    assert result_pdf["importance"].is_monotonic_decreasing and result_pdf[
        "importance"
    ].sum() == pytest.approx(1)


def test_tree_shapley_values_are_additive_for_every_test_lead(spark, small_dir):
    by_lead = (
        modeling.tree_shapley_values(spark, small_dir, SMALL_TREE_CLASSIFIERS["forest"])
        .toPandas()
        .groupby("lead_id")
    )
    assert (
        len(by_lead) == 100
        and by_lead.size().nunique() == 1
        and by_lead["model_output"].first().nunique() > 10
    )
    assert np.allclose(
        by_lead["base_value"].first() + by_lead["shapley_value"].sum(),
        by_lead["model_output"].first(),
    )


def test_logistic_jobs_match_exact_fit_and_forest_auc_is_comparable(spark, medium_dir):
    leads_pdf = load_with_split("feature_table", medium_dir).set_index("lead_id")
    leads_pdf["owner_tenure_days"] = leads_pdf["owner_tenure_days"].clip(lower=0)
    coefficients, probabilities = exact_logistic(
        leads_pdf, leads_pdf["split"] == "train", FeatureSet()
    )
    logistic_pdf = (
        modeling.train_logistic_model(spark, medium_dir).toPandas().set_index("lead_id")
    )
    assert logistic_pdf["probability"].to_dict() == pytest.approx(
        probabilities[leads_pdf["split"] == "test"].to_dict(), abs=1e-5
    )
    top_terms_pdf = modeling.logistic_top_coefficients(spark, medium_dir).toPandas()
    assert list(top_terms_pdf["term"]) == list(
        coefficients.drop("intercept").abs().nlargest(15).index
    )
    assert list(top_terms_pdf["coefficient"]) == pytest.approx(
        list(coefficients[top_terms_pdf["term"]]), abs=1e-5
    )
    forest_pdf = modeling.train_random_forest(spark, medium_dir).toPandas()
    assert sorted(forest_pdf["lead_id"]) == sorted(logistic_pdf.index)
    assert (
        exact_auc(forest_pdf["label"], forest_pdf["probability"])
        >= exact_auc(logistic_pdf["label"], logistic_pdf["probability"]) - 0.07
    )


def test_deeper_forests_have_more_nodes_and_fit_training_data_better(
    spark, small_dir, tmp_path
):
    full, shallow = collect_sorted_rows(
        modeling.compare_forest_depths(
            spark, small_dir, str(tmp_path), trees=9, depths=[2, None]
        )
    )
    assert (
        shallow[:3] == (2, 2, 1)
        and shallow[3] <= 9 * 7 < full[3]
        and full[1] > 9
        and full[4] > shallow[4] + 0.1
    )
    predictions_pdf = modeling.train_full_forest(
        spark, small_dir, str(tmp_path), trees=9
    ).toPandas()
    assert exact_auc(
        predictions_pdf["label"], predictions_pdf["probability"]
    ) == pytest.approx(full[5])
    assert (
        load_model(spark, str(tmp_path / "full_forest")).ensemble.totalNumNodes
        == full[3]
    )


def test_each_boosted_model_scores_every_test_lead(spark, small_dir):
    predictions_pdf = modeling.train_boosted_trees(
        spark, small_dir, dict.fromkeys("ab", SMALL_TREE_CLASSIFIERS["stumps"])
    ).toPandas()
    assert predictions_pdf.groupby("model")["lead_id"].nunique().to_dict() == {
        "a": 100,
        "b": 100,
    }
    assert (
        len(predictions_pdf) == 200
        and predictions_pdf["probability"].between(0, 1).all()
    )


def test_segment_stability_supports_terms_outside_canonical_features(
    spark, medium_dir, tmp_path
):
    rate_term = Term(
        "num__task_count_per_owner_day", "task_count_per_owner_day", coefficient=1.0
    )
    bucket_term = Term(
        "cat__task_count_bucket_6_10", "task_count_bucket", "6_10", coefficient=0.02
    )
    LinearModel((rate_term, bucket_term)).save(spark, str(tmp_path))
    report_df = validation.segment_stability(spark, medium_dir, str(tmp_path))
    segment_rows = report_df.where(
        "segment = 'status' AND method = 'saved_model'"
    ).collect()
    test_pdf = load_with_split("feature_table", medium_dir).query("split == 'test'")
    logits = (
        test_pdf[rate_term.feature] + 0.02 * (test_pdf[bucket_term.feature] == "6_10")
    ).round(9)
    labels_by_status = (
        test_pdf.assign(order=-logits)
        .sort_values(["order", "lead_id"])
        .groupby("status")["label"]
    )
    expected = {
        status: labels.iloc[: len(labels) // 10].mean()
        for status, labels in labels_by_status
        if len(labels) >= 20
    }
    assert {row.segment_value: row.top10_rate for row in segment_rows} == pytest.approx(
        expected
    )
