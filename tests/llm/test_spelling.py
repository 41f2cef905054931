import random
import re
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from leadsieve.llm import jobs
from leadsieve.llm.frequency_trie import FrequencyTrie, WordBatch, TriePartitioner
from leadsieve.llm.spelling import (
    VariantConfig,
    group_variants,
    extract_word_occurrences,
)
from tests.llm.corpora import (
    ASCII_LOWER,
    make_documents_df,
    random_words,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

# The letters a and q map to the same bucket, and a letter count wraps to zero at 16.
WORDS = st.lists(st.sampled_from(["a", "q", "b", "é", "😀", "a" * 15]), max_size=5).map(
    "".join
)


def is_within_one_edit(left, right):
    left, right = sorted((left, right), key=len)
    if len(left) == len(right):
        return sum(map(str.__ne__, left, right)) == 1
    return any(right[:i] + right[i + 1 :] == left for i in range(len(right)))


def reference_variants(texts, min_length=5, min_count=3):
    counts = Counter(
        word
        for text in texts
        for word in re.findall("[a-zÀ-ÿ]+", (text or "").translate(ASCII_LOWER))
    )
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    alphabet = set("".join(counts))
    neighbors = {}
    preferred_forms = {}
    for word, n in counts.items():
        splits = [
            (word[:i], word[i + skipped :])
            for i in range(len(word) + 1)
            for skipped in (0, 1)
        ]
        neighbors[word] = (
            {
                prefix + char + suffix
                for prefix, suffix in splits
                for char in ("", *alphabet)
            }
            - {word}
        ) & counts.keys()
        best = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        preferred_forms[word] = best if best and counts[best] >= 2 * n else None

    def find_root(word):
        return find_root(preferred_forms[word]) if preferred_forms[word] else word

    return sorted(
        (
            w,
            preferred_forms[w],
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(preferred_forms[w]),
        )
        for w, n in counts.items()
    )


def find_near_pairs(query_words, indexed_words):
    batches = FrequencyTrie(WordBatch(pa.array(indexed_words))).near(
        WordBatch(pa.array(query_words))
    )
    return [
        tuple(sorted((query_words[i], indexed_words[j])))
        for batch in batches
        for i, j in zip(*batch)
    ]


@settings(deadline=None, database=None, max_examples=150)
@given(st.sets(WORDS, min_size=1, max_size=40).map(sorted), st.lists(WORDS, max_size=4))
def test_finds_each_near_pair_once_for_any_trie_partitioning(words, boundary_words):
    partitioner = TriePartitioner(
        np.sort(WordBatch(pa.array(boundary_words, pa.string())).paths)
    )
    word_batch = WordBatch(pa.array(words))
    indexed_words = defaultdict(list)
    query_words = defaultdict(list)
    for word, partition in zip(
        words, partitioner.homes(word_batch, np.arange(len(words)))
    ):
        indexed_words[partition].append(word)
    for i, partition in zip(*partitioner.visits(word_batch)):
        query_words[partition].append(words[i])
    actual = [
        pair
        for partition in indexed_words
        for pair in find_near_pairs(query_words[partition], indexed_words[partition])
    ]
    assert sorted(actual) == [
        pair for pair in combinations(words, 2) if is_within_one_edit(*pair)
    ]


def test_job_matches_brute_force(spark, medium_dir):
    expected = reference_variants(
        row["text"] for row in read_table_rows(medium_dir, "documents")
    )
    assert any(form not in (None, root) for _, form, root, *_ in expected)
    assert collect_sorted_rows(jobs.spelling_variants(spark, medium_dir)) == expected


def test_matches_brute_force_with_many_partitions_and_skewed_leaf(spark):
    rng = random.Random(1)
    words = [*map("".join, permutations("abcde")), *random_words(rng, 240, "abcde")]
    texts = [f"{word} " * rng.randint(1, 9) for word in words]
    variants_df = group_variants(
        extract_word_occurrences(make_documents_df(spark, enumerate(texts))),
        VariantConfig(3, 1, section_letters=600),
    )
    assert collect_sorted_rows(variants_df) == reference_variants(texts, 3, 1)


def test_handles_chains_ties_and_edge_case_rows(spark):
    long_word = "ab" * 20_000
    chain = ["chain" + "x" * step for step in range(7)]
    counts = {word: 3 * 2**step for step, word in enumerate(chain)}
    counts |= {
        "house": 3,
        "mouse": 6,
        "Louse": 6,
        "Élan×": 3,
        "élan×": 5,
        "rarer": 2,
        "tiny": 9,
        long_word: 3,
        long_word[1:]: 6,
    }
    rows = [
        (None, f"{word}, ") for word, count in counts.items() for _ in range(count)
    ] + [(1, None), (2, "")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "word", "n")
    actual = collect_sorted_rows(
        group_variants(
            with_conflicting_columns(
                extract_word_occurrences(docs_df), "n", "form", "section"
            )
        )
    )
    assert {row[2] for row in actual if row[0] in chain} == {chain[-1]}
    assert [row for row in actual if row[0] not in chain] == [
        (long_word, long_word[1:], long_word[1:], 3, 1, 6),
        (long_word[1:], None, long_word[1:], 6, 1, None),
        ("house", "louse", "louse", 3, 2, 6),
        ("louse", None, "louse", 6, 2, None),
        ("mouse", None, "mouse", 6, 2, None),
        ("Élan×", None, "Élan×", 3, 1, None),
        ("élan×", None, "élan×", 5, 1, None),
    ]
    assert (
        collect_sorted_rows(group_variants(extract_word_occurrences(docs_df.limit(0))))
        == []
    )
