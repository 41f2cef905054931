import math
import random
from collections import Counter, defaultdict

import pytest

from leadsieve.errors import InputError
from leadsieve.llm import jobs
from leadsieve.llm.mixing import (
    FIXED_POINT_SCALE,
    MixConfig,
    mix_documents,
    build_mix_plan,
)
from leadsieve.sources.tables import create_local_table
from tests.llm.corpora import split_words, read_table_rows, with_conflicting_columns
from tests.support import LARGE_DATA_CONF, collect_sorted_rows, session_options


def make_corpus_df(spark, rows):
    return create_local_table(spark, rows, "doc_id bigint, text string, source string")


def assert_near_targets(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= max(
            row.size for row in rows
        )
        assert all(
            abs(row.copies - row.target / (row.source_size or 1)) < 1 for row in rows
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= 3 for row in rows
        )


def test_job_allocates_word_budget_by_cyclic_weights(spark, medium_dir):
    docs = read_table_rows(medium_dir, "documents")
    plan = jobs.source_mix(spark, medium_dir).collect()
    sizes = {row["doc_id"]: len(split_words(row["text"])) for row in docs}
    weights = {
        source: 1 + i % 3
        for i, source in enumerate(sorted({row["source"] for row in docs}))
    }
    assert {row.doc_id: row.size for row in plan} == sizes
    for row in plan:
        assert row.target == pytest.approx(
            sum(sizes.values()) * weights[row.source] / sum(weights.values())
        )
    assert_near_targets(plan)


def test_copies_match_reference_systematic_sampler(spark):
    rng = random.Random(1)
    weights = {"a": 1, "b": 2, "c": 3}
    expected = {}
    docs = sorted(
        (rng.randint(1, 9), doc_id, rng.choice("aaabbc")) for doc_id in range(300)
    )
    for source, weight in weights.items():
        source_docs = [
            (size, doc_id) for size, doc_id, doc_source in docs if doc_source == source
        ]
        rate = (
            sum(size for size, *_ in docs)
            * weight
            / 6
            / sum(size for size, _ in source_docs)
        )
        position = (
            spark.sql(f"SELECT xxhash64(0L, '{source}')").first()[0]
            % FIXED_POINT_SCALE
            / FIXED_POINT_SCALE
        )
        for _, doc_id in source_docs:
            expected[doc_id] = math.floor(position + rate) - math.floor(position)
            position += rate
    docs_df = make_corpus_df(
        spark,
        [
            (doc_id, "w " * size, source)
            for size, doc_id, source in rng.sample(docs, len(docs))
        ],
    )
    assert collect_sorted_rows(
        build_mix_plan(docs_df, MixConfig(max_epochs=9)), "doc_id", "copies"
    ) == sorted(expected.items())


def test_redistributes_excess_until_all_sources_are_within_cap_at_any_scale(spark):
    # Sources sort as B, a, é and null, with weights 1, 2, 3 and 1. Source a only hits its cap after receiving é's excess.
    counts = {"B": 680, "a": 110, "é": 10, None: 200}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs_df = make_corpus_df(
        spark,
        [
            (doc_id, "w " * (1 + 2 * (doc_id % 2)), source)
            for doc_id, source in enumerate(sources)
        ],
    )
    plan = build_mix_plan(docs_df).collect()
    assert {row.source: row.target for row in plan} == pytest.approx(
        {"B": 640, "a": 660, "é": 60, None: 640}
    )
    assert_near_targets(plan)
    with session_options(spark, LARGE_DATA_CONF):
        assert sorted(build_mix_plan(docs_df.repartition(5)).collect()) == sorted(plan)


def test_output_matches_plan_for_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \t\n", "b"),
        (3, "x\xa0y z", "c"),
        (3, "x\xa0y z", "c"),
        (None, "p q", None),
    ]
    rows.append((4, "w " * 200_000, "d"))
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, rows), "_key", "_COPIES", "size", "key", "copies"
    )
    plan = build_mix_plan(docs_df).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        [(1, 0), (2, 0), (3, 2), (3, 2), (None, 2), (4, 200_000)]
    )
    assert_near_targets(plan)
    mixed_df = mix_documents(docs_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(
        collect_sorted_rows(mixed_df, "doc_id", "_key", "_COPIES")
    ) == Counter(
        (row.doc_id, "mine", "mine") for row in plan for _ in range(row.copies)
    )


def test_heavily_duplicated_row_keeps_source_near_target(spark, either_size):
    rows = [(7, "the same row", "a")] * 200 + [
        (doc_id, "w " * (1 + doc_id % 4), "ab"[doc_id % 2]) for doc_id in range(10, 410)
    ]
    docs_df = make_corpus_df(spark, rows).selectExpr(
        "*", "map('kept', doc_id) AS serial"
    )
    plan = build_mix_plan(docs_df).collect()
    assert_near_targets(plan)
    assert {row.copies for row in plan if row.doc_id == 7} == {0, 1}
    assert Counter(
        row.serial["kept"] for row in mix_documents(docs_df.repartition(3)).collect()
    ) == Counter(row.doc_id for row in plan for _ in range(row.copies))


def test_named_weights_exclude_unlisted_sources(spark):
    docs_df = make_corpus_df(
        spark, [(doc_id, "w", "abc"[doc_id % 3]) for doc_id in range(30)]
    )
    mixed_df = mix_documents(docs_df, MixConfig(weights={"a": 1, "b": 4}, volume=0.5))
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 3, "b": 12}


def test_empty_table_and_invalid_weights(spark):
    assert build_mix_plan(make_corpus_df(spark, [])).collect() == []
    with pytest.raises(InputError):
        MixConfig(weights=[1, -1])
