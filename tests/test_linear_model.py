import math

import pytest

from leadsieve.errors import UnusableModelError
from leadsieve.models.linear import LinearModel
from leadsieve.models.terms import TERM_SCHEMA, Term
from leadsieve.sources.tables import create_local_table
from tests.support import assert_same_rows, collect_sorted_rows

INTERCEPT_TERM = Term("intercept", "intercept", None, 1.0, 0.0, 1.0, 0.5)
OPEN_STATUS_TERM = Term("cat__status_Open", "status", "Open", 1.0, 0.0, 1.0, 2.0)
OWNER_TERM = Term("cat__lead_owner_id_u", "lead_owner_id", "u", 0.0, 0.0, 1.0, 4.0)
AGE_TERM = Term("num__lead_age_days", "lead_age_days", None, 12.0, 10.0, 0.0, -1.0)


@pytest.fixture(scope="module")
def leads(spark):
    rows = [("a", "Open", "u", 9), ("b", "open", None, 10**9), ("c", None, "v", None)]
    return create_local_table(
        spark,
        rows,
        "lead_id string, status string, lead_owner_id string, lead_age_days bigint",
    )


def test_predict_imputes_nulls_and_ignores_unseen_categories(either_size, leads):
    predictions_df = LinearModel(
        (INTERCEPT_TERM, OPEN_STATUS_TERM, OWNER_TERM, AGE_TERM)
    ).predict(leads)
    assert predictions_df.columns == [*leads.columns, "logit", "probability"]
    assert_same_rows(
        collect_sorted_rows(predictions_df, "lead_id", "logit", "probability"),
        [
            ("a", 7.5, 1 / (1 + math.exp(-7.5))),
            ("b", 10.5 - 10**9, 0),
            ("c", 0.5, 1 / (1 + math.exp(-0.5))),
        ],
    )


def test_explanation_summary_adapts_to_number_of_reasons(leads):
    def get_summaries(*terms):
        explanations = collect_sorted_rows(
            LinearModel(terms).explain(leads), "lead_id", "xai_summary"
        )
        return [
            summary.removeprefix("This lead is ranked higher because ")
            for _, summary in explanations
        ]

    assert get_summaries(INTERCEPT_TERM, OPEN_STATUS_TERM, OWNER_TERM, AGE_TERM)[
        :2
    ] == [
        "status = open and lower lead age increased priority.",
        "higher lead age reduced priority.",
    ]
    assert set(get_summaries(INTERCEPT_TERM)) == {"no strong positive driver detected."}


def test_importance_includes_leads_outside_the_category(leads):
    assert_same_rows(
        collect_sorted_rows(
            LinearModel((INTERCEPT_TERM, OPEN_STATUS_TERM, OWNER_TERM)).importance(
                leads
            )
        ),
        [
            (OWNER_TERM.term, "assigned owner", 4 / 3, 1),
            (OPEN_STATUS_TERM.term, "status", 4 / 3, 2),
        ],
    )


def test_intercept_only_model_has_no_shapley_values_or_importances(leads):
    model = LinearModel((INTERCEPT_TERM,))
    assert model.shapley_values(leads).count() == model.importance(leads).count() == 0


@pytest.mark.parametrize(
    "terms",
    [[], [AGE_TERM._replace(coefficient=None)], [AGE_TERM._replace(center=math.nan)]],
)
def test_from_table_rejects_incomplete_models(spark, terms):
    with pytest.raises(UnusableModelError):
        LinearModel.from_table(create_local_table(spark, terms, TERM_SCHEMA))
