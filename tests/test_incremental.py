import pytest
from pyspark.errors import PySparkException

from leadsieve.errors import MissingInputError
from leadsieve.functions.expressions import project, aggregate_by
from leadsieve.operators.cleaning import latest_versions
from leadsieve.plans.incremental import IncrementalLeadMaster, upsert_task_exports
from leadsieve.plans.sql import load_query
from leadsieve.sources import merge_table
from leadsieve.sources.crm import read_crm_tables, read_raw
from leadsieve.sources.merge_table import MergeTable
from leadsieve.sources.schemas import LEADS, TASKS, USERS
from tests.support import (
    assert_matches_sql,
    split_into_three_batches,
    collect_sorted_rows,
)


@pytest.fixture
def totals(spark, tmp_path):
    return MergeTable(
        spark, str(tmp_path), lambda df: aggregate_by(df, "id", n="sum(n)")
    )


def test_failed_merge_leaves_table_unchanged(spark, totals):
    with pytest.raises(MissingInputError):
        totals.read()
    totals.merge("first", project(spark.range(1), "id", n="1L"))
    with pytest.raises(PySparkException):
        totals.merge(
            "second",
            project(spark.range(2), "id", n="IF(id = 0, 1L, raise_error('stopped'))"),
        )
    assert collect_sorted_rows(totals.read()) == [(0, 1)]
    totals.merge("second", project(spark.range(2), "id", n="1L"))
    assert collect_sorted_rows(totals.read()) == [(0, 2), (1, 1)]


def test_compaction_preserves_rows_and_committed_batch_ids(spark, totals, monkeypatch):
    monkeypatch.setattr(merge_table, "MAX_PARTS", 2)
    for batch_id in ("a", "b", "c", "a"):
        totals.merge(batch_id, project(spark.range(1), "id", n="1L"))
    (compacted_part,) = totals.live_parts()
    assert (
        collect_sorted_rows(totals.read())
        == collect_sorted_rows(spark.read.parquet(compacted_part))
        == [(0, 3)]
    )


def test_small_batches_do_not_rewrite_large_part(spark, totals, monkeypatch):
    monkeypatch.setattr(merge_table, "MAX_PARTS", 2)
    totals.merge("history", project(spark.range(50_000), "id", n="1L"))
    (large_part,) = totals.live_parts()
    for batch_id in ("a", "b"):
        totals.merge(batch_id, project(spark.range(1), "id", n="1L"))
    assert len(totals.live_parts()) == 2 and large_part in totals.live_parts()
    totals.compact()
    assert len(totals.live_parts()) == 1 and collect_sorted_rows(
        totals.read().filter("n != 1")
    ) == [(0, 3)]


def test_task_upsert_is_independent_of_batch_order(spark, spoiled_dir, tmp_path):
    tasks = read_raw(spark, spoiled_dir, TASKS)
    first, second, third = split_into_three_batches(tasks)
    upserted_df = upsert_task_exports(
        spark, {"3": third, "1": first, "2": second, "1 again": first}, str(tmp_path)
    )
    assert collect_sorted_rows(upserted_df) == collect_sorted_rows(
        latest_versions(tasks)
    )


def test_incremental_lead_master_matches_full_recompute(spark, spoiled_dir, tmp_path):
    leads, tasks, users = read_crm_tables(spark, spoiled_dir, LEADS, TASKS, USERS)
    batches = dict(
        zip(
            "abc", zip(split_into_three_batches(leads), split_into_three_batches(tasks))
        )
    )
    for batch_id in "cabc":
        IncrementalLeadMaster(spark, str(tmp_path)).apply(batch_id, *batches[batch_id])
    published_df = IncrementalLeadMaster(spark, str(tmp_path)).publish(users)
    assert_matches_sql(published_df, load_query("lead_master"), spoiled_dir)


def test_each_commit_stores_one_batch_id_and_replayed_batches_are_skipped(
    spark, totals, tmp_path
):
    batch_df = project(spark.range(1), "id", n="1L")
    assert [
        totals.merge(f"export/{day}", batch_df) for day in (1, 2, 3, 4, 5, 1, 4, 5)
    ] == [True] * 5 + [False] * 3
    assert [
        path.read_text().count("export/")
        for path in (tmp_path / "commits").glob("*.json")
    ] == [1] * 5
    assert collect_sorted_rows(totals.read()) == [(0, 5)]
