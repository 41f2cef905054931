import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    FeatureHasher,
    Interaction,
    OneHotEncoder,
    RFormula,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.tuning import TrainValidationSplit

from leadsieve.errors import MissingColumnError, MissingInputError, UnusableModelError
from leadsieve.functions.expressions import with_columns
from leadsieve.models.outside import OutsideModel
from leadsieve.models.selection import load_model
from leadsieve.plans.lead_lists import score_lead_file, score_with_outside_model
from tests.support import read_report, collect_sorted_rows

# Synthetic leads. Three column names collide with the model's own columns.
LEADS_CSV = """id,Stage,Tasks,budget,probability,features,won
a,Open,1,2.5e1,high,x,maybe
b, Qualified ,,70,low,y,
c,Lost,4,-3,,z,no
"""


@pytest.fixture(scope="module")
def history(spark):
    return spark.range(0, 90, numPartitions=1).selectExpr(
        "string(id) AS lead_id",
        "IF(id % 3 = 0, 'Qualified', 'Open') AS status",
        "double(id % 5) AS task_count",
        "double(id) AS budget",
        "int(id % 3 = 0 OR id % 7 < id / 10) AS label",
        "IF(label = 1, 'yes', 'no') AS won",
    )


def fit_pipeline(train_df, unseen="keep", classifier=None):
    """Fit a classification pipeline. Most leads are won, so StringIndexer maps the positive label to class 0."""
    stages = [
        StringIndexer(inputCol="won", outputCol="outcome"),
        StringIndexer(inputCols=["status"], outputCols=["code"], handleInvalid=unseen),
        OneHotEncoder(inputCol="code", outputCol="indicators"),
        VectorAssembler(
            inputCols=["indicators", "task_count", "budget"], outputCol="features"
        ),
        classifier or LogisticRegression(labelCol="outcome", regParam=0.1, maxIter=5),
    ]
    return Pipeline(stages=stages).fit(train_df)


def test_saved_pipeline_changes_only_model_probability(spark, history, tmp_path):
    pipeline = fit_pipeline(history)
    paths = [str(tmp_path / name) for name in ("leads.csv", "model", "ranked")]
    pipeline.save(paths[1])
    (tmp_path / "leads.csv").write_text(LEADS_CSV)
    scored_df = score_with_outside_model(spark, *paths)
    imputed_df = spark.sql(
        "VALUES ('Open', 1, 25), ('Qualified', 0, 70), ('Lost', 4, -3) t(status, task_count, budget)"
    )
    expected = dict(
        zip(
            "abc",
            (row.probability[0] for row in pipeline.transform(imputed_df).collect()),
        )
    )
    assert expected["b"] > 0.8 > expected["a"]
    assert {
        row["lead_id"]: float(row["model_probability"]) for row in read_report(paths[2])
    } == pytest.approx(expected)
    rule_scored_df = score_lead_file(spark, paths[0])
    assert collect_sorted_rows(
        scored_df.drop("model_probability")
    ) == collect_sorted_rows(rule_scored_df.drop("model_probability"))


@pytest.mark.parametrize(("label", "class_of_1"), [("label", 1), ("won", 0)])
def test_rformula_tree_pipeline_predictions_survive_save_and_load(
    spark, history, tmp_path, label, class_of_1
):
    formula = RFormula(formula=f"{label} ~ status + budget", labelCol="outcome")
    pipeline = Pipeline(
        stages=[formula, DecisionTreeClassifier(maxDepth=2, labelCol="outcome")]
    ).fit(history)
    for _ in range(2):
        OutsideModel(pipeline).save(spark, str(tmp_path))
    expected = sorted(
        (row.lead_id, row.probability[class_of_1])
        for row in pipeline.transform(history).collect()
    )
    assert (
        collect_sorted_rows(
            load_model(spark, str(tmp_path)).predict(history), "lead_id", "probability"
        )
        == expected
    )
    with pytest.raises(UnusableModelError, match="budget"):
        OutsideModel(pipeline).predict(history.drop("budget"))


@pytest.mark.parametrize(
    "encoder",
    [
        lambda: RFormula(
            formula="label ~ status + region + budget + budget:seats + is_partner"
        ),
        lambda: FeatureHasher(
            inputCols=["status", "budget", "region"],
            categoricalCols=["region"],
            numFeatures=64,
        ),
        lambda: Interaction(inputCols=["budget", "seats"]),
        lambda: OneHotEncoder(inputCol="seats"),
        lambda: VectorAssembler(inputCols=["budget", "is_partner"]),
    ],
    ids=["formula", "hasher", "interaction", "codes", "flags"],
)
def test_numeric_and_boolean_strings_score_the_same_as_typed_inputs(history, encoder):
    typed_df = with_columns(
        history,
        seats="int(budget % 4)",
        region="string(int(budget % 7))",
        is_partner="budget % 3 = 1",
    )
    stage = encoder()
    stage = stage.setOutputCol("features") if stage.hasParam("outputCol") else stage
    pipeline = Pipeline(
        stages=[stage, LogisticRegression(regParam=0.1, maxIter=2)]
    ).fit(typed_df)
    expected = sorted(
        (row.lead_id, row.probability[1])
        for row in pipeline.transform(typed_df).collect()
    )
    string_df = with_columns(
        typed_df,
        **{name: f"string({name})" for name in ("budget", "seats", "is_partner")},
    )
    assert len({probability for _, probability in expected}) > 1
    assert (
        collect_sorted_rows(
            OutsideModel(pipeline).predict(string_df), "lead_id", "probability"
        )
        == expected
    )


def test_load_model_uses_best_model_from_train_validation_split(
    spark, history, tmp_path
):
    naive_bayes = NaiveBayes(modelType="gaussian")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["budget"], outputCol="features"),
            naive_bayes,
        ]
    )
    tuned_model = TrainValidationSplit(
        estimator=pipeline,
        estimatorParamMaps=[{naive_bayes.smoothing: 1.0}],
        evaluator=BinaryClassificationEvaluator(),
    ).fit(history)
    tuned_model.save(str(tmp_path / "search"))
    expected = sorted(
        (row.lead_id, row.probability[1])
        for row in tuned_model.transform(history).collect()
    )
    assert (
        collect_sorted_rows(
            load_model(spark, str(tmp_path / "search")).predict(history),
            "lead_id",
            "probability",
        )
        == expected
    )


def test_predict_raises_unless_every_row_is_scored(history):
    unseen_status_df = with_columns(history, status="IF(budget = 7, 'Lost', status)")
    with pytest.raises(UnusableModelError, match="Unseen label: Lost"):
        OutsideModel(fit_pipeline(history, unseen="error")).predict(unseen_status_df)
    skip_invalid_model = OutsideModel(fit_pipeline(history, unseen="skip"))
    with pytest.raises(UnusableModelError, match="89 probabilities for 90 rows"):
        skip_invalid_model.predict(unseen_status_df)
    with pytest.raises(MissingColumnError, match="status"):
        skip_invalid_model.predict(history.drop("status"))


def test_rejects_non_probabilistic_unfitted_corrupt_and_missing_models(
    spark, history, tmp_path
):
    invalid_models = {
        "margins": fit_pipeline(
            history, classifier=LinearSVC(labelCol="outcome", maxIter=1)
        ),
        "unfitted": Pipeline(stages=[LogisticRegression()]),
        "cut_off": fit_pipeline(history),
    }
    for name, model in invalid_models.items():
        model.save(str(tmp_path / name))
    # Simulate a corrupt model data file.
    next((tmp_path / "cut_off/stages").glob("4_*/data/*.parquet")).write_text("?")
    for name in invalid_models:
        with pytest.raises(UnusableModelError):
            load_model(spark, str(tmp_path / name))
    with pytest.raises(MissingInputError):
        score_with_outside_model(spark, str(tmp_path), str(tmp_path / "nothing"))
