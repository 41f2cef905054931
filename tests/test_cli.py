import shutil

import pytest

from leadsieve.cli import discover_jobs, main
from tests.support import read_report, run_sql


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command and returns its result rows."""

    def run_command(*args):
        assert main([*map(str, args), "--csv", str(tmp_path / "result")]) == 0
        return read_report(tmp_path / "result")

    return run_command


@pytest.fixture
def arrived(small_dir, tmp_path):
    """Return a helper that copies a table into a landing directory for streaming jobs."""

    def stage_table(table):
        (tmp_path / table).mkdir()
        shutil.copyfile(
            f"{small_dir}/{table}.parquet", tmp_path / table / "first.parquet"
        )
        return tmp_path / table

    return stage_table


def test_only_jobs_are_exposed_as_commands():
    assert {
        "score-upload-bundle",
        "compare-models",
        "ingest-crm-exports",
        "score-new-leads",
    } < set(discover_jobs())
    assert not {"upsert-task-exports", "rank-lead-list", "open-bundle"} & set(
        discover_jobs()
    )


def test_missing_input_is_reported_without_a_traceback(spark, tmp_path, capsys):
    assert main(["clean-leads", str(tmp_path)]) == 1
    assert "crm_leads" in capsys.readouterr().err


def test_scores_file_with_only_an_id_column(run, tmp_path):
    (tmp_path / "bare.csv").write_text("id\nx\n")
    (row,) = run("score-lead-file", tmp_path / "bare.csv")
    assert (row["lead_id"], row["priority_bucket"]) == ("x", "Hot")
    assert (row["priority_score"], row["model_probability"]) == ("54.25", "0.5425")
    assert row["reason_3"] == "higher closed task count increased priority"


def test_options_are_parsed_to_declared_types(run, small_dir):
    first_row = run("lead-contact-features", small_dir, "--as-of", "2000-01-01")[0]
    assert int(first_row["lead_age_days"]) < -8000
    assert {
        row["split"] for row in run("stratified-split", small_dir, "--test-share", "1")
    } == {"test"}


def test_string_lists_are_accepted_as_arguments_and_options(run, small_dir, tmp_path):
    (tmp_path / "leads.csv").write_text("id,name\nx,Ana\ny,Ben\n")
    run(
        "score-lead-file",
        tmp_path / "leads.csv",
        "--output-path",
        tmp_path / "ranked",
        "--single-line",
    )
    matches = run("look-up-scored-leads", tmp_path / "ranked", "ana", "y")
    assert sorted((row["request"], row["name"]) for row in matches) == [
        ("ana", "Ana"),
        ("y", "Ben"),
    ]
    format_report = run(
        "standardize-crm-dates",
        small_dir,
        "--date-formats",
        "a=yyyy-MM-dd",
        "b=dd/MM/yyyy",
    )
    assert (
        "a"
        in {
            row["format_name"]
            for row in format_report
            if row["column_name"] == "created_date"
        }
        <= {"a", "b", ""}
    )


def test_batch_updates(run, small_dir, tmp_path):
    tasks = run("merge-task-export", small_dir, "monday", tmp_path / "tasks")
    assert len(tasks) == len(run_sql("SELECT DISTINCT id FROM crm_tasks", small_dir))
    assert (
        len(run("update-lead-master", small_dir, "monday", tmp_path / "master")) == 500
    )


def test_task_streams(run, arrived, small_dir, tmp_path):
    tasks_dir = arrived("crm_tasks")
    total_tasks = sum(
        int(row["task_count"])
        for row in run("update-task-rollup", tasks_dir, tmp_path / "rollup")
    )
    assert total_tasks == len(
        run_sql("FROM crm_tasks WHERE who_id IS NOT NULL", small_dir)
    )
    assert run("update-weekly-owner-activity", tasks_dir, tmp_path / "weekly")


def test_streaming_lead_scoring(run, arrived, small_dir, tmp_path):
    rates = run(
        "freeze-scoring",
        small_dir,
        f"{small_dir}/model_terms.parquet",
        tmp_path / "frozen",
    )
    assert "Qualified" in {row["category"] for row in rates}
    assert (
        len(
            run(
                "score-new-leads",
                arrived("crm_leads"),
                tmp_path / "frozen",
                tmp_path / "scored",
            )
        )
        == 500
    )
