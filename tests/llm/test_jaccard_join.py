import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadsieve.llm import jaccard_join, jobs, statements
from leadsieve.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from leadsieve.llm.part_enum import PartEnum
from leadsieve.llm.ragged import RaggedArray
from leadsieve.llm.set_sketches import parity_sketches, find_candidate_pairs
from leadsieve.llm.set_verification import verified_links
from tests.llm.corpora import (
    all_links,
    connected_components,
    make_documents_df,
    apply_random_edits,
    random_words,
    shingles,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    session_options,
)

SMALL_CHUNK_SIMILARITY = SimilarityConfig(
    shingle_words=3, threshold=0.8, chunk_shingles=2500
)
SMALL_SETS = st.frozensets(st.integers(0, 6), min_size=1) | st.frozensets(
    st.integers(0, 99), min_size=1
)


def expected_groups(texts, shingle_words, threshold):
    sets = {
        doc_id: frozenset(map(hash, shingles(text, shingle_words)))
        for doc_id, text in texts.items()
    }
    component_ids = connected_components(sets, all_links(sets, threshold))
    return sorted((doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets)


def to_ragged(sets):
    elements = [element for elements in sets for element in sorted(elements)]
    return RaggedArray.of_lengths(
        np.array(elements, np.uint64), np.array([len(elements) for elements in sets])
    )


def compute_signatures(scheme, sets):
    ragged_sets = to_ragged(sets)
    frequencies = Counter(element for elements in sets for element in elements)
    signatures, _ = scheme.signatures(
        ragged_sets,
        np.array([frequencies[element] for element in ragged_sets.values.tolist()]),
    )
    return [set(row.tolist()) for row in signatures]


def near_threshold_sets(threshold):
    """Return sets in groups of three: two that just meet the Jaccard threshold, then a random half of their union."""
    rng, sets = random.Random(1), []
    for union_size in [*range(1, 150), *range(240, 330, 3), 2100]:
        elements = [rng.getrandbits(64) for _ in range(union_size)]
        n_differences = int(union_size * (1 - threshold))
        n_left_only = rng.choice([0, rng.randint(0, n_differences)])
        sets += [
            elements[n_differences - n_left_only :],
            elements[: n_differences - n_left_only] + elements[n_differences:],
        ]
        sets.append(rng.sample(elements, union_size // 2))
    return sets


@pytest.fixture
def shuffled_sets(monkeypatch):
    """Record the number of shingle sets shuffled in each pass of the join."""
    counts = []
    original_map_groups = jaccard_join.map_groups

    def counting_map_groups(df, *args):
        if "shingles" in df.columns:
            counts.append(df.count())
        return original_map_groups(df, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", counting_map_groups)
    return counts


@pytest.fixture(scope="module")
def tangled_texts():
    """Return near and exact duplicates, a chain of successive edits, and boilerplate-heavy texts, keyed by shuffled IDs."""
    rng = random.Random(7)
    base_words = random_words(rng, 60)
    boilerplate = random_words(rng, 40)
    edit_chain = [random_words(rng, 50)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = (
        edit_chain
        + [apply_random_edits(rng, base_words, rng.randint(0, 5)) for _ in range(120)]
        + [boilerplate]
    )
    texts += [boilerplate + random_words(rng, rng.randint(1, 30)) for _ in range(60)]
    return dict(enumerate(map(" ".join, rng.sample(texts, len(texts)))))


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 10), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
@pytest.mark.parametrize(("cells", "tolerated"), [(1, 0), (3, 1), (5, 2)])
def test_similar_sets_share_minimum_number_of_signatures(threshold, cells, tolerated):
    scheme = PartEnum(threshold, cells, tolerated)
    sets = near_threshold_sets(threshold)
    signatures = compute_signatures(scheme, sets)
    min_overlaps = scheme.quorum(to_ragged(sets).lengths)
    for i in range(0, len(sets), 3):
        assert (
            len(signatures[i] & signatures[i + 1]) >= max(min_overlaps[i : i + 2]) > 1
        )


@pytest.mark.parametrize("threshold", [Fraction(3, 10), Fraction(17, 20), Fraction(1)])
def test_sketch_filter_has_no_false_negatives(threshold):
    sets = to_ragged(near_threshold_sets(threshold))
    non_empty_indices = np.flatnonzero(sets.lengths)
    candidates = dict(
        find_candidate_pairs(
            parity_sketches(sets),
            sets.lengths,
            non_empty_indices,
            non_empty_indices,
            threshold,
        )
    )
    assert all(
        i + 1 in candidates[i] and i in candidates[i + 1]
        for i in range(0, len(sets), 3)
    )
    assert threshold < 0.5 or max(map(len, candidates.values())) <= 3


def test_shared_boilerplate_causes_no_signature_collisions():
    rng = random.Random(2)
    boilerplate = [rng.getrandbits(64) for _ in range(100)]
    sets = [boilerplate + [rng.getrandbits(64) for _ in range(100)] for _ in range(50)]
    signatures = compute_signatures(PartEnum(Fraction(4, 5)), sets * 2)
    assert set(
        Counter(signature for row in signatures for signature in row).values()
    ) == {2}


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(SMALL_SETS, min_size=1))
def test_verified_links_match_brute_force_for_arbitrary_sets(sets):
    nodes = range(len(sets))
    ragged_sets = to_ragged(sets)
    expected = all_links(dict(enumerate(sets)), Fraction(1, 2))
    ragged_columns = {
        "shingles": ragged_sets,
        "sketch": parity_sketches(ragged_sets),
        "signatures": to_ragged([[0]] * len(sets)),
    }
    scalar_columns = {
        "node": nodes,
        "component": nodes,
        "visiting": [False] * len(sets),
        "n_shingles": ragged_sets.lengths,
    }
    table = pa.table(
        scalar_columns
        | {name: values.to_binary() for name, values in ragged_columns.items()}
    )
    all_edges, spanning_edges = (
        verified_links(table, Fraction(1, 2), all_pairs) for all_pairs in (True, False)
    )
    all_edges, spanning_edges = (
        list(zip(edges["node"].to_pylist(), edges["other"].to_pylist()))
        for edges in (all_edges, spanning_edges)
    )
    assert sorted(all_edges) == list(expected) and connected_components(
        nodes, spanning_edges
    ) == connected_components(nodes, expected)


def test_job_matches_brute_force(spark, medium_dir):
    assert_matches_sql(
        jobs.near_duplicate_groups(spark, medium_dir),
        statements.NEAR_DUPLICATE_GROUPS_SQL,
        medium_dir,
    )


def test_components_spanning_many_chunks_match_brute_force(spark, tangled_texts):
    with session_options(spark, LARGE_DATA_CONF):
        actual = collect_sorted_rows(
            find_similarity_components(
                make_documents_df(spark, tangled_texts.items()), SMALL_CHUNK_SIMILARITY
            )
        )
    assert actual == expected_groups(tangled_texts, 3, Fraction(4, 5))


def test_large_component_is_merged_across_chunks_with_bounded_shuffle(
    spark, shuffled_sets
):
    rng = random.Random(4)
    base_words = random_words(rng, 100)
    texts = dict(
        enumerate(" ".join(apply_random_edits(rng, base_words, 2)) for _ in range(3000))
    )
    components_df = find_similarity_components(
        make_documents_df(spark, texts.items()),
        SimilarityConfig(3, 0.7, chunk_shingles=20_000),
    )
    assert {row.component_id for row in components_df.collect()} == {0}
    assert len(shuffled_sets) > 1 and sum(shuffled_sets) < 2 * len(texts)


def test_templated_texts_with_few_matches_are_not_replicated_to_every_chunk(
    spark, shuffled_sets
):
    rng = random.Random(5)
    template_slots = [
        random_words(rng, 3 if position % 10 == 5 else 1) for position in range(200)
    ]
    texts = {
        doc_id: " ".join(map(rng.choice, template_slots)) for doc_id in range(1000)
    }
    components_df = find_similarity_components(
        make_documents_df(spark, texts.items()),
        SimilarityConfig(4, 0.8, chunk_shingles=40_000),
    )
    expected = expected_groups(texts, 4, Fraction(4, 5))
    assert (
        collect_sorted_rows(components_df) == expected
        and 800 < len({component_id for _, _, component_id in expected}) < 990
    )
    assert sum(shuffled_sets) < 2 * len(texts)


def test_pairs_and_membership_cover_each_link_exactly_once(spark, tangled_texts):
    sets = {doc_id: shingles(text, 3) for doc_id, text in tangled_texts.items()}
    canonical_ids = {elements: doc_id for doc_id, elements in reversed(sets.items())}
    expected_links = all_links(
        {doc_id: elements for elements, doc_id in canonical_ids.items()}, Fraction(4, 5)
    )
    pairs_df, members_df = find_similar_pairs(
        make_documents_df(spark, tangled_texts.items()), SMALL_CHUNK_SIMILARITY
    )
    assert_same_rows(
        collect_sorted_rows(pairs_df),
        [(*pair, jaccard) for pair, jaccard in expected_links.items()],
    )
    assert collect_sorted_rows(members_df) == [
        (doc_id, canonical_ids[elements]) for doc_id, elements in sets.items()
    ]


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    rng = random.Random(3)
    long_words = random_words(rng, 40_000)
    short_words = random_words(rng, 24)
    retained_rows = [
        (None, "no id"),
        (1, None),
        (2, None),
        (3, " \n"),
        (4, "Two  Words"),
        (6, "É"),
        (7, "é"),
        (7, "other"),
    ]
    retained_rows += [
        (8, " ".join(long_words)),
        (10, " ".join(short_words)),
        (12, " ".join(short_words[5:])),
    ]
    duplicate_rows = [
        (4, "Two  Words"),
        (5, "two\twords"),
        (9, " ".join(apply_random_edits(rng, long_words, 300))),
        (13, "No id"),
    ]
    duplicate_rows.append((11, " ".join(short_words[:20])))
    docs_df = with_conflicting_columns(
        make_documents_df(spark, duplicate_rows + retained_rows),
        "_key",
        "_rows",
        "node",
        "document",
        "root",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "_key"
    ) == collect_sorted_rows(make_documents_df(spark, retained_rows), "*", "'mine'")


def test_null_and_blank_texts_have_no_shingles_or_links(spark):
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \t"),
        (5, "one"),
        (6, "One"),
        (6, "One"),
    ]
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 0, 4),
        (5, 1, 5),
        (6, 1, 5),
        (6, 1, 5),
    ]
    assert (
        collect_sorted_rows(find_similarity_components(make_documents_df(spark, rows)))
        == expected
    )


def test_empty_table(spark):
    assert (
        collect_sorted_rows(find_similarity_components(make_documents_df(spark, [])))
        == []
    )
