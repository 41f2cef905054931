import pytest

from leadsieve.functions.expressions import with_columns, project
from leadsieve.models import batch_scoring
from leadsieve.models.preprocessing import FeatureSet
from leadsieve.models.training_set import TrainingSet
from leadsieve.models.trees import VECTOR_COLUMN, Boosting, Forest
from tests.support import collect_sorted_rows, session_options


@pytest.fixture(scope="module")
def training(spark):
    numeric_exprs = {name: f"pmod(hash(id, '{name}'), 3) - 1" for name in "abcd"}
    label_expr = "int(pmod(hash(id), 9) < 4 + a + b * c + IF(kind = '2', 2 * d, 0))"
    df = project(
        spark.range(0, 600, 1, 2),
        lead_id="id",
        **numeric_exprs,
        kind="string(id % 4)",
        label=label_expr,
    )
    return TrainingSet.of(df, FeatureSet(list(numeric_exprs), ["kind"]))


@pytest.mark.parametrize(
    "trees",
    [
        Forest(trees=6, leaf_size=5),
        Boosting(trees=4, leaf_size=5, trees_at_once=4),
        Forest(trees=2, depth=0),
    ],
    ids=["forest", "boosted", "no split"],
)
def test_batch_scoring_matches_mllib_probabilities(spark, training, monkeypatch, trees):
    model = trees.fit(training)
    input_df = with_columns(
        training.rows,
        kind="IF(lead_id % 3 = 0, 'new', kind)",
        a="IF(lead_id % 7 = 0, NULL, a)",
    )
    assert (
        len(
            {type(row[VECTOR_COLUMN]) for row in model.inputs.apply(input_df).collect()}
        )
        == 2
    )
    mllib_df = model.predict(input_df)
    monkeypatch.setattr(batch_scoring, "FEWEST_TREES", 2)
    monkeypatch.setattr(
        model.ensemble,
        "transform",
        lambda *_: pytest.fail("the trees were walked lead by lead"),
    )
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}):
        batched_df = model.predict(input_df)
        actual, expected = (
            dict(collect_sorted_rows(df, "lead_id", "probability"))
            for df in (batched_df, mllib_df)
        )
    assert batched_df.dtypes == mllib_df.dtypes and actual == pytest.approx(
        expected, abs=1e-14
    )
