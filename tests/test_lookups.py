from leadsieve import settings
from leadsieve.functions.expressions import with_columns, project
from leadsieve.operators.lookups import lookup_join, lookup_expressions
from leadsieve.sources.tables import create_local_table
from tests.support import (
    LARGE_DATA_CONF,
    get_executed_plan,
    collect_sorted_rows,
    session_options,
)


def test_lookup_join_preserves_rows_and_never_matches_null_keys(spark, either_size):
    df = create_local_table(
        spark, [(1, "a"), (2, "a"), (3, None), (4, "z")], "id int, key string"
    )
    lookup_df = create_local_table(
        spark, [("a", 10), (None, 20), ("b", 30)], "key string, found int"
    )
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, ["key"], ["id"]), "id", "found"
    ) == [(1, 10), (2, 10), (3, None), (4, None)]


def test_shuffle_lookup_join_avoids_skew_from_hot_and_null_keys(spark):
    df = project(
        spark.range(60_000), "id", key="CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END"
    )
    lookup_df = project(spark.range(60_000), key="id", found="-id")
    with session_options(
        spark,
        LARGE_DATA_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        joined_df = with_columns(
            lookup_join(df, lookup_df, ["key"], ["id"]), task="spark_partition_id()"
        )
        assert "Broadcast" not in get_executed_plan(joined_df)
        result_pdf = joined_df.toPandas()
    assert (
        len(result_pdf) == 60_000
        and (result_pdf["found"] == -result_pdf["key"]).sum() == 40_000
    )
    assert result_pdf["task"].value_counts(normalize=True).max() < 1 / 3


def test_lookup_expressions_match_only_entries_in_their_own_slot(spark, either_size):
    df = create_local_table(
        spark,
        [(1, 0.0, 0.0), (2, -0.0, None), (3, None, 5.0)],
        "id int, a double, b double",
    )
    entries = [(0, 0.0, "a0"), (1, 0.0, "b0"), (1, None, "b-")]
    lookup_df = create_local_table(
        spark, entries, "slot int, value double, result string"
    )
    result_df = lookup_expressions(df, lookup_df, {"by_a": "a", "by_b": "b"}, ["id"])
    assert result_df.columns == ["id", "a", "b", "by_a", "by_b"]
    assert collect_sorted_rows(result_df, "id", "by_a", "by_b") == [
        (1, "a0", "b0"),
        (2, "a0", "b-"),
        (3, None, None),
    ]


def test_small_slots_share_one_broadcast_and_only_large_slot_is_shuffled(spark):
    df = spark.range(5_000)
    entries = [
        (slot, value, value + 1)
        for slot, size in enumerate([10, 10, 5_000])
        for value in range(size)
    ]
    lookup_df = create_local_table(
        spark, entries, "slot int, value bigint, result bigint"
    )
    with session_options(
        spark, LARGE_DATA_CONF | {settings.BROADCAST_BYTES.key: "10000"}
    ):
        result_df = lookup_expressions(
            df, lookup_df, {"a": "id % 10", "b": "id % 7", "c": "id"}, ["id"]
        )
        plan = get_executed_plan(result_df)
    assert [
        plan.count(node)
        for node in ("+- BroadcastExchange", "BroadcastHashJoin", "SortMergeJoin")
    ] == [1, 2, 1]
    assert (
        result_df.where("a = id % 10 + 1 AND b = id % 7 + 1 AND c = id + 1").count()
        == 5_000
    )
