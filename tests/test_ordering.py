import random

import pytest

from leadsieve.functions.expressions import with_columns
from leadsieve.operators import ordering
from leadsieve.operators.ordering import RANK_COLUMNS, first_per_group, rank_rows
from leadsieve.sources.tables import create_local_table
from tests.support import LARGE_DATA_CONF, collect_sorted_rows, session_options

SCHEMA = "id string, team string, score double, weight bigint"


@pytest.fixture(scope="module")
def records():
    """Return skewed records: about a third share one score and about half share one team."""
    rng = random.Random(1)
    return [
        (
            f"é\"'${i}",
            rng.choice(["a", "a", "a", "b", None, f"small {i % 40}"]),
            rng.choice(
                [
                    0.5,
                    0.5,
                    rng.random(),
                    rng.random(),
                    rng.randrange(-2, 3),
                    rng.choice([None, -0.0]),
                ]
            ),
            rng.randrange(3),
        )
        for i in range(900)
    ]


def brute_force(records, grouped):
    def sort_key(record):
        return (record[2] is not None, record[2] or 0)

    for current in records:
        group = [other for other in records if not grouped or other[1] == current[1]]
        at_or_below = [other for other in group if sort_key(other) <= sort_key(current)]
        yield (
            current[0],
            sum(
                (sort_key(other), other[0]) <= (sort_key(current), current[0])
                for other in at_or_below
            ),
            sum(sort_key(other) < sort_key(current) for other in at_or_below),
            len(at_or_below),
            len(group),
            sum(other[3] for other in at_or_below),
            sum(other[3] for other in group),
        )


@pytest.mark.parametrize("within", [[], ["team"]], ids=["whole_table", "per_team"])
def test_rank_rows_matches_brute_force(spark, either_size, records, within):
    df = create_local_table(spark, records, SCHEMA).repartition(5)
    ranked_df = rank_rows(
        df, "score", ["id"], within=within, weights={"load": "weight"}
    )
    assert collect_sorted_rows(
        ranked_df, "id", *RANK_COLUMNS, "load_through", "load_total"
    ) == sorted(brute_force(records, within))


def test_rank_rows_handles_empty_input(spark, either_size):
    assert (
        rank_rows(create_local_table(spark, [], SCHEMA), "score", ["id"]).count() == 0
    )


def test_rank_rows_avoids_partition_skew_when_all_rows_tie(spark):
    with session_options(
        spark,
        LARGE_DATA_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        ranked_pdf = with_columns(
            rank_rows(spark.range(40_000), "1D", ["id"]), task="spark_partition_id()"
        ).toPandas()
    assert (ranked_pdf[ordering.POSITION] == ranked_pdf["id"] + 1).all()
    assert set(
        zip(ranked_pdf[ordering.ROWS_BEFORE], ranked_pdf[ordering.ROWS_THROUGH])
    ) == {(0, 40_000)}
    assert ranked_pdf["task"].value_counts(normalize=True).max() < 1 / 3


def test_first_per_group_treats_null_as_a_key(spark):
    df = create_local_table(
        spark, [(None, 2), (None, 1), ("a", 3)], "key string, rank int"
    )
    assert collect_sorted_rows(first_per_group(df, ["key"], "rank")) == [
        (None, 1),
        ("a", 3),
    ]
