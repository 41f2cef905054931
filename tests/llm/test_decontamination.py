import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from leadsieve.llm import jobs
from leadsieve.llm.decontamination import (
    TilingConfig,
    drop_contaminated,
    find_contamination,
)
from leadsieve.llm.string_tiling import greedy_string_tiling
from leadsieve.llm.text import splitmix64
from leadsieve.sources.tables import create_local_table
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    random_words,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

# The benchmark items in this file are synthetic test data.
BENCHMARK_ITEM = "Which of the four keepers, all born in Ålesund, lit the lamp first? Explain why the others waited until dawn."
TOKEN_LISTS = st.lists(st.integers(0, 2), max_size=25)


def make_benchmark_df(spark, rows):
    return create_local_table(spark, rows, "item_id bigint, text string").coalesce(2)


def tokenize_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def reference_tiles(pattern, text, min_length):
    pattern = list(pattern)
    text = list(text)
    tiles = []
    for length in range(len(pattern), min_length - 1, -1):
        for pattern_start in range(len(pattern) - length + 1):
            for text_start in range(len(text) - length + 1):
                if (
                    pattern[pattern_start] == text[text_start]
                    and pattern[pattern_start : pattern_start + length]
                    == text[text_start : text_start + length]
                ):
                    (
                        pattern[pattern_start : pattern_start + length],
                        text[text_start : text_start + length],
                    ) = [-1] * length, [-2] * length
                    tiles.append((pattern_start, text_start, length))
    return tiles


@settings(deadline=None, database=None)
@given(TOKEN_LISTS, TOKEN_LISTS, st.integers(1, 4))
def test_tiles_match_brute_force(pattern, text, min_length):
    token_hashes = (
        splitmix64(np.array(tokens, np.int64)) for tokens in (pattern, text)
    )
    assert greedy_string_tiling(*token_hashes, min_length) == reference_tiles(
        pattern, text, min_length
    )


def test_job_flags_exactly_the_documents_containing_a_benchmark_item(spark, medium_dir):
    docs = {
        row["doc_id"]: f" {' '.join(tokenize_words(row['text']))} "
        for row in read_table_rows(medium_dir, "documents")
    }
    items = {
        row["item_id"]: f" {' '.join(tokenize_words(row['text']))} "
        for row in read_table_rows(medium_dir, "benchmark")
    }
    expected = sorted(
        (doc_id, item_id, 1.0)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    )
    assert expected
    assert (
        collect_sorted_rows(
            jobs.benchmark_contamination(spark, medium_dir),
            "doc_id",
            "item_id",
            "coverage",
        )
        == expected
    )


def test_seed_and_excerpt_filtering_misses_no_pairs_with_shared_boilerplate(
    spark, either_size
):
    rng = random.Random(1)
    boilerplate = random_words(rng, 6)
    items = [boilerplate + random_words(rng, rng.randint(0, 14)) for _ in range(8)]
    docs = []
    for _ in range(70):
        item = apply_random_edits(rng, rng.choice(items), rng.randint(0, 4))
        split_index = rng.randrange(len(item))
        parts = [
            item[split_index:],
            random_words(rng, rng.randint(0, 3)),
            item[:split_index],
            boilerplate,
        ]
        docs.append([word for part in rng.sample(parts, 3) for word in part])
    coverage_by_pair = {
        (doc_id, item_id): sum(tile[2] for tile in reference_tiles(item, doc, 3))
        / len(item)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
    }
    input_dfs = make_documents_df(
        spark, enumerate(map(" ".join, docs))
    ), make_benchmark_df(spark, enumerate(map(" ".join, items)))
    actual = collect_sorted_rows(
        find_contamination(*input_dfs, TilingConfig(3, 0.6)),
        "doc_id",
        "item_id",
        "coverage",
    )
    assert actual == [
        (*pair, coverage)
        for pair, coverage in coverage_by_pair.items()
        if coverage >= 0.6
    ]


def test_locates_reordered_and_reformatted_passages(spark):
    item_suffix = "EXPLAIN why the others\nwaited until dawn"
    item_prefix = "which of the four keepers - all born in åLESUND"
    text = f"😀 {item_suffix}. Some words between. “{item_prefix}”"
    [row] = find_contamination(
        make_documents_df(spark, [(1, text), (2, item_prefix)]),
        make_benchmark_df(spark, [(8, BENCHMARK_ITEM)]),
    ).collect()
    assert (row.doc_id, row.item_id, row.coverage) == (1, 8, 16 / 20)
    assert [(tile.item_word, text[tile.start : tile.end]) for tile in row.tiles] == [
        (0, item_prefix),
        (13, item_suffix),
    ]


def test_detects_short_items_and_items_in_unspaced_scripts(spark):
    items_df = make_benchmark_df(
        spark,
        enumerate(
            [
                "Who wrote Hamlet?",
                "哪一位守塔人最先点亮了灯？",
                "Yes",
                "Define entropy.",
            ]
        ),
    )
    texts = [
        "Quiz: who wrote HAMLET, and when?",
        "Who wrote that Hamlet?",
        "请问哪一位守塔人最先点亮了灯呢",
        "守塔人点灯",
    ]
    docs_df = make_documents_df(
        spark, enumerate([*texts, "Yes!", "Yes, define entropy"])
    )
    actual = collect_sorted_rows(
        find_contamination(docs_df, items_df),
        "doc_id",
        "item_id",
        "coverage",
        "tiles[0].start",
        "tiles[0].end",
    )
    assert actual == [
        (0, 0, 1.0, 6, 22),
        (2, 1, 1.0, 2, 14),
        (4, 2, 1.0, 0, 3),
        (5, 3, 1.0, 5, 19),
    ]
    assert (5, 2) in collect_sorted_rows(
        find_contamination(docs_df, items_df, TilingConfig(shortest_quote=1)),
        "doc_id",
        "item_id",
    )


def test_handles_edge_case_rows(spark):
    clean_rows = [
        (None, "clean"),
        (1, None),
        (2, ""),
        (3, "Yes, it is"),
        (3, "Yes, it is"),
        (4, "clean too"),
    ]
    contaminated_rows = [
        (None, BENCHMARK_ITEM),
        (4, BENCHMARK_ITEM),
        (5, BENCHMARK_ITEM),
        (5, BENCHMARK_ITEM),
        (6, "filler " * 100_000 + BENCHMARK_ITEM),
        (7, "la " * 50_000),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, clean_rows + contaminated_rows),
        "_key",
        "doc",
        "seed",
        "item_id",
    )
    items_df = make_benchmark_df(
        spark,
        [
            (None, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
            (1, None),
            (2, ""),
            (3, "Yes"),
            (4, "la " * 30),
        ],
    )
    decontaminated_df = drop_contaminated(
        docs_df, with_conflicting_columns(items_df, "doc_id", "item")
    )
    assert decontaminated_df.columns == docs_df.columns
    assert collect_sorted_rows(decontaminated_df, "doc_id", "text", "_key") == [
        (*row, "mine") for row in clean_rows
    ]
    assert collect_sorted_rows(find_contamination(docs_df, items_df.limit(0))) == []
    assert collect_sorted_rows(find_contamination(docs_df.limit(0), items_df)) == []
