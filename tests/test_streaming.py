"""Streaming tests. Input arrives in batches, and the last checkpoint commit is deleted between runs to force a replay."""

import datetime
from pathlib import Path

import pytest

from leadsieve.errors import InputError, MissingInputError
from leadsieve.plans.inputs import load_saved_model
from leadsieve.plans.sql import load_query, with_dependencies
from leadsieve.sources.crm import read_crm_tables, read_raw
from leadsieve.sources.schemas import LEADS, TASKS, USERS
from leadsieve.streaming.batches import STATE_STORE_OPTIONS, read_entity_stream
from leadsieve.streaming.lead_scoring import save_scoring_artifacts, score_lead_stream
from leadsieve.streaming.task_activity import (
    keep_task_rollup,
    keep_weekly_owner_activity,
)
from tests.support import (
    assert_matches_sql,
    split_into_three_batches,
    make_raw_table,
    collect_sorted_rows,
)


def run_with_interruptions(spark, tmp_path: Path, entity, batches, job):
    """Run ``job`` after each input batch, simulating a crash between the previous run's write and checkpoint commit."""
    for batch_df in batches:
        if commits := sorted((tmp_path / "state/progress/commits").glob("[0-9]*")):
            commits[-1].unlink()
            commits[-1].with_name(f".{commits[-1].name}.crc").unlink()
        batch_df.coalesce(1).write.mode("append").parquet(str(tmp_path / "arrivals"))
        result_df = job(
            read_entity_stream(spark, str(tmp_path / "arrivals"), entity),
            str(tmp_path / "state"),
        )
    return result_df


def test_streaming_rollup_matches_batch_rollup(spark, spoiled_dir, tmp_path):
    batches = split_into_three_batches(read_raw(spark, spoiled_dir, TASKS))
    result_df = run_with_interruptions(
        spark, tmp_path, TASKS, batches, keep_task_rollup
    )
    assert_matches_sql(result_df, load_query("task_rollup"), spoiled_dir)
    assert all(spark.conf.get(option, None) is None for option in STATE_STORE_OPTIONS)


def test_rollup_is_empty_before_any_file_arrives(spark, tmp_path):
    result_df = keep_task_rollup(
        read_entity_stream(spark, str(tmp_path), TASKS), str(tmp_path / "_state")
    )
    assert (result_df.count(), result_df.columns[0]) == (0, "lead_id")


def test_late_arriving_rows_update_past_weeks(spark, tmp_path):
    def make_task(task_id, created_day, exported_day, priority=None, owner_id="u"):
        exported_at = datetime.datetime(2024, 1, exported_day, 23, 59)
        created_date = f"2024-01-{created_day:02}"
        return {
            "id": task_id,
            "owner_id": owner_id,
            "created_date": created_date,
            "exported_at": exported_at,
            "priority": priority,
        }

    batches = [
        [
            make_task("redeemed", 7, 30),
            make_task("late", 1, 9, " high"),
            make_task("next week", 8, 15),
        ],
        [
            make_task("redeemed", 7, 14, "HIGH"),
            make_task("late", 1, 9),
            make_task("undated", 32, 9),
            make_task("stray", 1, 2, owner_id=None),
        ],
    ]
    batch_dfs = [make_raw_table(spark, TASKS, *rows) for rows in batches]
    result_df = run_with_interruptions(
        spark, tmp_path, TASKS, batch_dfs, keep_weekly_owner_activity
    )
    assert collect_sorted_rows(result_df) == [
        ("u", datetime.date(2024, 1, 1), 2, 1, 1),
        ("u", datetime.date(2024, 1, 8), 1, 0, 0),
    ]


def test_batch_recomputes_only_affected_weeks_without_state_store(spark, tmp_path):
    task_dates = [
        [("a", "2024-01-01"), ("b", "2024-01-08")],
        [("undated", None)],
        [("a", "2024-01-02"), ("c", "2024-01-03")],
    ]
    batches = [
        [{"id": task_id, "owner_id": "u", "created_date": day} for task_id, day in rows]
        for rows in task_dates
    ]
    batch_dfs = [make_raw_table(spark, TASKS, *rows) for rows in batches]
    result_df = run_with_interruptions(
        spark, tmp_path, TASKS, batch_dfs, keep_weekly_owner_activity
    )
    assert collect_sorted_rows(
        result_df, "day(week_start)", "task_count", "late_task_count"
    ) == [(1, 2, 2), (8, 1, 1)]
    written_df = spark.read.parquet(
        *map(str, (tmp_path / "state/table/parts").iterdir())
    )
    assert collect_sorted_rows(written_df, "_batch", "day(week_start)") == [
        (0, 1),
        (0, 8),
        (2, 1),
    ]
    assert not (tmp_path / "state/progress/state").exists()


def test_resuming_from_aggregates_without_task_records_raises(spark, tmp_path):
    run_with_interruptions(
        spark,
        tmp_path,
        TASKS,
        [make_raw_table(spark, TASKS, {"id": "a", "who_id": "b"})],
        keep_task_rollup,
    )
    with pytest.raises(InputError, match="without their tasks"):
        keep_weekly_owner_activity(
            read_entity_stream(spark, str(tmp_path / "arrivals"), TASKS),
            str(tmp_path / "state"),
        )


def test_streaming_lead_scores_match_batch_scores(spark, spoiled_dir, tmp_path):
    leads_df, tasks_df, users_df = read_crm_tables(
        spark, spoiled_dir, LEADS, TASKS, USERS
    )
    artifacts_dir = str(tmp_path / "frozen")
    with pytest.raises(MissingInputError):
        score_lead_stream(
            read_entity_stream(spark, str(tmp_path), LEADS),
            artifacts_dir,
            str(tmp_path / "state"),
        )
    save_scoring_artifacts(
        leads_df,
        tasks_df,
        users_df,
        load_saved_model(spark, spoiled_dir),
        artifacts_dir,
    )
    result_df = run_with_interruptions(
        spark,
        tmp_path,
        LEADS,
        split_into_three_batches(leads_df),
        lambda stream_df, state_dir: score_lead_stream(
            stream_df, artifacts_dir, state_dir
        ),
    )
    expected_sql = f"SELECT {', '.join(result_df.columns)} FROM fitted_scorecard JOIN saved_model_predictions USING (lead_id)"
    assert_matches_sql(result_df, with_dependencies(expected_sql), spoiled_dir)
