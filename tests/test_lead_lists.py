import math

import pytest

from leadsieve.errors import (
    InputError,
    MissingColumnError,
    MissingInputError,
    UnusableModelError,
)
from leadsieve.models.linear import LinearModel
from leadsieve.models.terms import Term
from leadsieve.operators import scorecards, views
from leadsieve.plans.lead_lists import review_ranked_list, score_lead_file
from tests.support import (
    get_executed_plan,
    read_report,
    collect_sorted_rows,
    session_options,
)

# The names and companies are synthetic test data.
LEADS_CSV = """Stage,name,Company,Tasks,status,probability, notes
Open,Ana,"Acme, Inc.",1,Working,10," two
lines"
,Ben,a.c.m.e,9,Qualified,20,N/A
Open,Ana,"Acme, Inc.",1,,30,
Nurturing,,,many,,40,
"""


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("lists")
    (folder / "leads.csv").write_text(LEADS_CSV)
    return folder


@pytest.fixture(scope="module")
def ranked(spark, folder):
    (folder / "ranked").mkdir()
    (folder / "ranked" / "part-earlier.csv").write_text("rank\n99\n")
    return score_lead_file(spark, str(folder / "leads.csv"), str(folder / "ranked"))


def test_export_is_sorted_by_rank_with_input_columns_first(ranked, folder):
    exported_rows = read_report(folder / "ranked")
    assert list(exported_rows[0]) == ranked.columns
    assert ranked.columns[:7] == [
        "status",
        "name",
        "company",
        "task_count",
        "probability",
        "notes",
        "lead_source",
    ]
    assert [
        (row["rank"], row["probability"], row["status"], row["notes"])
        for row in exported_rows
    ] == [
        ("1", "20", "Qualified", ""),
        ("2", "10", "Open", " two\nlines"),
        ("3", "30", "Open", ""),
        ("4", "40", "Nurturing", ""),
    ]


def test_model_probability_comes_from_provided_model(spark, folder):
    LinearModel(
        (Term("num__task_count", "task_count", None, 0.0, 1.0, 8.0, 1.0),)
    ).save(spark, str(folder / "model"))
    scored_df = score_lead_file(
        spark, str(folder / "leads.csv"), model_path=str(folder / "model")
    )
    first, second, *_ = collect_sorted_rows(
        scored_df, "probability", "model_probability"
    )
    assert (first, second) == (
        ("10", 0.5),
        ("20", pytest.approx(1 / (1 + math.exp(-1)))),
    )


def test_missing_file_or_invalid_model_raises(spark, folder, small_dir):
    with pytest.raises(MissingInputError):
        score_lead_file(spark, str(folder / "nothing.csv"))
    with pytest.raises(MissingInputError):
        score_lead_file(
            spark, str(folder / "leads.csv"), model_path=str(folder / "nothing")
        )
    with pytest.raises(UnusableModelError):
        score_lead_file(
            spark,
            str(folder / "leads.csv"),
            model_path=f"{small_dir}/crm_users.parquet",
        )


def test_deduplication_keeps_top_ranked_row_with_original_rank(ranked):
    deduplicated_rows = collect_sorted_rows(
        views.best_row_per_lead(ranked), "rank", "split_part(display_name, ' | ', 1)"
    )
    assert deduplicated_rows == [(1, "Ben"), (2, "Ana"), (4, "Unknown")]


@pytest.mark.parametrize(
    ("bucket", "search", "ranks"),
    [
        ("All", " ", [1, 2, 4]),
        ("Hot", "", [1]),
        ("All", " INC. ", [2]),
        ("All", "a.", [1]),
        ("Cold", "acme", []),
    ],
)
def test_shortlist_search_matches_literal_substrings(ranked, bucket, search, ranks):
    assert [
        row["rank"] for row in views.shortlist(ranked, bucket, search).collect()
    ] == ranks


def test_regex_search_is_opt_in(ranked):
    assert collect_sorted_rows(
        views.search_leads(ranked, "^B.N$", as_pattern=True), "name"
    ) == [("Ben",)]


@pytest.mark.parametrize("options", [{"size": 9}, {"size": 201}, {"bucket": "hot"}])
def test_shortlist_rejects_invalid_parameters(ranked, options):
    with pytest.raises(InputError):
        views.shortlist(ranked, **options)


def test_conflicting_input_columns_and_duplicate_row_ids_are_preserved(spark, tmp_path):
    (tmp_path / "own.csv").write_text(
        "row_id,Rank,Priority_Score,tasks\n7,first,high,1\n7,second,low,5\n"
    )
    scored_df = score_lead_file(spark, str(tmp_path / "own.csv"))
    assert scored_df.columns[:4] == [
        "row_id",
        "input_Rank",
        "input_Priority_Score",
        "task_count",
    ]
    assert collect_sorted_rows(
        scored_df, "rank", "input_Rank", "input_Priority_Score"
    ) == [(1, "second", "low"), (2, "first", "high")]


def test_passthrough_columns_are_pruned_from_scoring_and_ranking(
    spark, folder, monkeypatch
):
    captured_dfs = []
    for name, step in (
        ("rule_scores", scorecards.rule_scores),
        ("with_priority", scorecards.with_priority),
    ):
        monkeypatch.setattr(
            scorecards,
            name,
            lambda df, key, step=step: captured_dfs.append(df) or step(df, key),
        )
    assert "notes" in score_lead_file(spark, str(folder / "leads.csv")).columns
    scoring_columns, ranking_columns = (set(df.columns) for df in captured_dfs)
    assert "task_count" in scoring_columns - ranking_columns and not {
        "notes",
        "name",
        "company",
        "probability",
    } & (scoring_columns | ranking_columns)
    with session_options(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        read_schema = get_executed_plan(captured_dfs[0]).partition("ReadSchema")[2]
    assert "task_count" in read_schema and "notes" not in read_schema


def test_saved_list_is_reviewed_without_rescoring(
    spark, ranked, folder, tmp_path, monkeypatch
):
    monkeypatch.delattr(scorecards, "rule_scores")
    review_df = review_ranked_list(
        spark, str(folder / "ranked"), str(tmp_path), search=" inc. ", size=10, rank=2
    )
    assert collect_sorted_rows(
        review_df,
        "rank",
        "lead_id",
        "company",
        "priority_bucket",
        "bucket_count",
        "shortlist_place",
    ) == [
        (1, None, "a.c.m.e", "Hot", 1, None),
        (2, None, "Acme, Inc.", "Warm", 2, 1),
        (4, None, None, "Cold", 1, None),
    ]
    assert read_report(tmp_path / "bucket_counts") == [
        dict(total="4", hot="1", warm="2", cool="0", cold="1")
    ]
    assert [(row["rank"], *row) for row in read_report(tmp_path / "shortlist")] == [
        ("2", *views.SHORTLIST_COLUMNS)
    ]
    detail = {
        row["field"]: row["value"] for row in read_report(tmp_path / "lead_detail")
    }
    assert [
        detail[name] for name in ("notes", "probability", "task_count", "rank")
    ] == [" two\nlines", "10", "1", "2"]
    assert (
        detail["display_name"].startswith("Ana | Warm | ")
        and detail["priority_percentile"] == "0.625"
    )


def test_review_rejects_missing_or_unranked_list(spark, folder):
    with pytest.raises(MissingInputError):
        review_ranked_list(spark, str(folder / "nothing"))
    with pytest.raises(MissingColumnError, match="priority_score"):
        review_ranked_list(spark, str(folder / "leads.csv"))
