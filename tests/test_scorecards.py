import pytest

from leadsieve.columns import CONVERTED, SCORECARD_COLUMNS
from leadsieve.errors import MissingColumnError, MissingInputError
from leadsieve.functions.expressions import with_columns, project
from leadsieve.operators import scorecards, sketches, weights
from leadsieve.operators.features import fill_missing_features
from leadsieve.operators.fitted_scorecard import (
    FittedScorecard,
    compute_holdout_scores,
    compute_training_distributions,
    with_holdout_priority,
)
from leadsieve.operators.splitting import (
    IS_TEST,
    IS_TRAIN,
    stratified_split,
    training_labels,
)
from leadsieve.plans import scoring
from leadsieve.plans.inputs import split_features
from leadsieve.plans.sql import load_query
from leadsieve.sources.tables import create_local_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)

FITTED_COLUMNS = ("lead_id", "split", "label", *SCORECARD_COLUMNS)


@pytest.fixture(scope="module")
def split(spark, spoiled_dir):
    return split_features(spark, spoiled_dir)


@pytest.mark.parametrize(
    "scorecard",
    [weights.EQUAL_SCORECARD, weights.CONTEXT_SCORECARD, weights.RULE_SCORECARD],
)
def test_weights_keep_scores_between_0_and_100(scorecard):
    assert sum(block.points for block in scorecard.blocks.values()) == 100
    assert all(
        sum(block.weights.values()) == pytest.approx(1)
        for block in scorecard.blocks.values()
    )


def test_bucket_upper_bounds_are_inclusive(spark):
    df = create_local_table(
        spark,
        [[0.0], [0.25], [0.5], [0.75], [0.76], [1.0]],
        "priority_percentile double",
    )
    assert [
        row[1] for row in collect_sorted_rows(weights.with_bucket_and_action(df))
    ] == ["Cold", "Cold", "Cool", "Warm", "Hot", "Hot"]


def test_scorecards_handle_single_lead(spark):
    lead_df = fill_missing_features(
        create_local_table(spark, [("a", 1)], f"lead_id string, {CONVERTED} int")
    )
    context_scores_df = scorecards.with_priority(
        scorecards.compute_context_scores(lead_df), ["lead_id"]
    )
    assert collect_sorted_rows(
        scorecards.equal_scorecard(lead_df), "priority_score", "priority_bucket"
    ) == [(70, "Warm")]
    assert collect_sorted_rows(
        context_scores_df, "priority_score", "priority_bucket"
    ) == [(70, "Hot")]


def test_stored_scorecard_has_expected_shape_with_label_last(
    spark, small_dir, tmp_path
):
    scoring.build_context_scorecard(spark, small_dir, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path / "context_scorecard"))
    assert (stored_df.count(), len(stored_df.columns), stored_df.columns[-1]) == (
        500,
        33,
        CONVERTED,
    )


def test_approx_scorecard_is_within_error_bound_of_exact(spark, medium_dir):
    approx_pdf = (
        scoring.approx_context_scorecard(spark, medium_dir)
        .toPandas()
        .set_index("lead_id")
        .sort_index()
    )
    exact_pdf = (
        run_sql(load_query("context_scorecard"), medium_dir)
        .to_pandas()
        .set_index("lead_id")
        .sort_index()
    )
    score = approx_pdf["priority_score"]
    percentile = approx_pdf["priority_percentile"]
    assert approx_pdf.index.equals(exact_pdf.index)
    assert (
        score - exact_pdf["priority_score"]
    ).abs().max() <= 100 * sketches.PERCENTILE_ERROR
    assert (percentile - score.rank(pct=True)).abs().max() <= sketches.PERCENTILE_ERROR
    assert percentile[score.sort_values().index].is_monotonic_increasing
    assert ((approx_pdf["priority_bucket"] == "Hot") == (percentile > 0.75)).all()


def test_stratified_split_is_exact_and_independent_of_partitioning(spark):
    labels_df = project(spark.range(1_003), lead_id="string(id)", label="int(id < 103)")
    split_df = stratified_split(labels_df)
    assert collect_sorted_rows(split_df.where(IS_TEST).groupBy("label").count()) == [
        (0, 180),
        (1, 21),
    ]
    assert collect_sorted_rows(split_df) == collect_sorted_rows(
        stratified_split(labels_df.repartition(3))
    )
    assert collect_sorted_rows(split_df) != collect_sorted_rows(
        stratified_split(labels_df, seed=1)
    )


def test_training_labels_requires_label_column(spark):
    with pytest.raises(MissingColumnError, match="is_converted"):
        training_labels(spark.range(1))


def test_holdout_labels_do_not_leak_into_fitted_scores(split, spoiled_dir):
    flip_label_expr = f"IF({IS_TEST}, 1 - label, label)"
    scored_df = with_columns(
        with_holdout_priority(
            compute_holdout_scores(with_columns(split, label=flip_label_expr))
        ),
        label=flip_label_expr,
    )
    assert_matches_sql(
        scored_df.select(*FITTED_COLUMNS), load_query("fitted_scorecard"), spoiled_dir
    )


def test_saved_scorecard_reproduces_holdout_scores_for_unseen_leads(
    spark, split, spoiled_dir, tmp_path
):
    with pytest.raises(MissingInputError):
        FittedScorecard.load(spark, str(tmp_path))
    scorecard = FittedScorecard.fit(split.where(IS_TRAIN))
    for _ in range(2):
        scorecard.save(str(tmp_path))
    scored_df = FittedScorecard.load(spark, str(tmp_path)).apply(split.where(IS_TEST))
    assert_matches_sql(
        scored_df.select(*FITTED_COLUMNS),
        f"{load_query('fitted_scorecard')} WHERE {IS_TEST}",
        spoiled_dir,
    )


def test_unseen_values_are_ranked_by_training_empirical_cdf(spark):
    def make_leads(ages):
        df = with_columns(
            create_local_table(spark, enumerate(ages), "lead_id int, age int"),
            label="0",
        )
        null_columns = dict.fromkeys(
            ["days_since_last_task_activity", "days_since_last_task_created"],
            "double(NULL)",
        )
        return with_columns(
            fill_missing_features(df), lead_age_days="age", **null_columns
        )

    scored_df = FittedScorecard.fit(make_leads([10, 20, 20, 40])).apply(
        make_leads([5, 10, 25, 40, 99, None])
    )
    percentiles = collect_sorted_rows(
        scored_df,
        "int(lead_id)",
        f"1 - urgency_score / {weights.URGENCY_WEIGHTS['lead_age_days']}",
    )
    assert_same_rows(percentiles, enumerate([0, 0.25, 0.75, 1, 1, 0.25]))


def test_all_null_column_distribution_defaults_to_single_zero(spark):
    train_df = create_local_table(
        spark, [(2, None), (2, None), (5, None)], "a int, b int"
    )
    assert collect_sorted_rows(
        compute_training_distributions(train_df, ["a", "b"])
    ) == [("a", 2, 2, 3), ("a", 5, 3, 3), ("b", 0, 1, 1)]
