"""A trie over letter-frequency vectors, used to find words at edit distance one.

Letters are hashed into 16 buckets. A word's path is its letter count in each bucket, with one trie level per bucket.
A single edit decrements at most one count and increments at most one other. A depth-first search therefore follows
the word's own path with a budget of one deficit and one surplus, then verifies the candidates in the leaves it reaches.

The deficit is always spent first, so each pair is found in one direction only, which halves the search. A query
finds the words obtained by deleting one of its letters, or by substituting a letter from the same or a later bucket.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from leadsieve.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from leadsieve.llm.text import RollingHash, to_code_points, splitmix64

# A path is packed into a 64-bit integer, with each count modulo 16 as one digit.
NUM_LEVELS = 16
DIGIT_BITS = 4
DIGIT_MASK = (1 << DIGIT_BITS) - 1
LEVEL_SHIFTS = np.arange(NUM_LEVELS - 1, -1, -1, dtype=np.uint64) * np.uint64(
    DIGIT_BITS
)

LETTERS_PER_BATCH = 1 << 20


class Budget(NamedTuple):
    """Remaining number of missing (deficit) and extra (surplus) letters allowed, relative to the query word."""

    deficit: int = 1
    surplus: int = 1

    def moves(self) -> Iterator[tuple[int, "Budget"]]:
        """Yield (delta, remaining budget) for each allowed change to the next count."""
        yield 0, self
        if self.deficit:
            yield -1, self._replace(deficit=0)
        elif self.surplus:
            yield 1, self._replace(surplus=0)


class WordBatch:
    """A batch of words. ``counts`` has one row per trie level, and each word in ``letters`` ends with a terminator."""

    def __init__(self, words: pa.Array | pa.ChunkedArray):
        self.letters = to_code_points(words)
        self.lengths = self.letters.lengths - 1
        bins = self.letters.values % NUM_LEVELS * len(words) + self.letters.owners()
        terminators = self.letters.offsets[1:] - 1
        self.counts = np.bincount(
            np.delete(bins, terminators), minlength=NUM_LEVELS * len(words)
        ).reshape(NUM_LEVELS, len(words))
        self.paths = (
            (self.counts & DIGIT_MASK).astype(np.uint64) << LEVEL_SHIFTS[:, None]
        ).sum(axis=0)

    def halves(self, shorter_by: int = 0) -> np.ndarray:
        """Return two rows of hashes: each word's prefix and suffix of ``(length - shorter_by) // 2`` letters."""
        starts = self.letters.offsets[:-1]
        half_lengths = np.maximum(self.lengths - shorter_by, 0) // 2
        hashes = RollingHash(self.letters.values)
        ends = starts + self.lengths
        return splitmix64(
            np.stack(
                [
                    hashes.between(starts, starts + half_lengths),
                    hashes.between(ends - half_lengths, ends),
                ]
            )
        )


class _Trie(ABC):
    def _search(
        self, words: WordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, Budget]]:
        """Yield batches of (word index, node, remaining budget) for every node at which a word's search terminates."""

        def descend(
            level: int, word_indices: np.ndarray, nodes: np.ndarray, budget: Budget
        ) -> Iterator[tuple]:
            counts = words.counts[level, word_indices]
            for delta, remaining in budget.moves():
                is_valid = counts + delta >= 0
                children, is_terminal, should_descend = self._enter(
                    level, nodes[is_valid], counts[is_valid] + delta & DIGIT_MASK
                )
                if is_terminal.any():
                    yield word_indices[is_valid][is_terminal], children[
                        is_terminal
                    ], remaining
                if should_descend.any():
                    yield from descend(
                        level + 1,
                        word_indices[is_valid][should_descend],
                        children[should_descend],
                        remaining,
                    )

        return descend(
            0,
            np.arange(len(words.paths)),
            np.zeros(len(words.paths), np.int64),
            Budget(),
        )

    @abstractmethod
    def _enter(
        self, level: int, nodes: np.ndarray, digits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's child for its digit, and masks for where the search terminates and where it descends."""


class FrequencyTrie(_Trie):
    """A bitmap trie. Nodes are numbered per level in path order; each stores a child bitmap and its first child's index."""

    def __init__(self, words: WordBatch):
        self._words, (paths, leaves) = words, np.unique(
            words.paths, return_inverse=True
        )
        self._children, self._first_child = [], []
        for shift in LEVEL_SHIFTS:
            nodes = np.unique(paths >> shift)
            first_children = run_offsets(nodes >> np.uint64(DIGIT_BITS))[:-1]
            self._children.append(
                np.bitwise_or.reduceat(
                    1 << (nodes.view(np.int64) & DIGIT_MASK), first_children
                )
            )
            self._first_child.append(first_children)
        keys = _leaf_keys(leaves, words.halves())
        self._by_half = np.argsort(keys)
        self._half_keys = np.sort(keys)

    def near(self, words: WordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (index in ``words``, index in the trie) for pairs at edit distance one.

        A leaf may hold a large number of anagrams. A single edit leaves one half of a word intact, so only the leaf's
        words with a matching half are compared letter by letter.
        """
        half_hashes = words.halves(), words.halves(shorter_by=1)
        for word_indices, leaves, remaining in self._search(words):
            shorter_by = remaining.surplus - remaining.deficit
            for side, keys in enumerate(
                _leaf_keys(leaves, half_hashes[shorter_by][:, word_indices])
            ):
                for queries, candidates in self._with_half(
                    side, keys, word_indices, words.letters.lengths[word_indices]
                ):
                    edit_positions, is_match = _check_single_edits(
                        words.letters,
                        queries,
                        self._words.letters.take(candidates),
                        shorter_by,
                    )
                    is_match &= (
                        edit_positions < self._words.lengths[candidates] // 2
                    ) == side
                    if remaining == Budget():
                        is_match &= _letter_at(
                            words, queries, edit_positions
                        ) < _letter_at(self._words, candidates, edit_positions)
                    yield queries[is_match], candidates[is_match]

    def _enter(
        self, level: int, nodes: np.ndarray, digits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bitmaps = self._children[level][nodes]
        digit_bits = 1 << digits
        is_leaf = level == NUM_LEVELS - 1
        children = self._first_child[level][nodes] + np.bitwise_count(
            bitmaps & digit_bits - 1
        )
        exists = bitmaps & digit_bits > 0
        return children, exists & is_leaf, exists & (not is_leaf)

    def _with_half(
        self, side: int, keys: np.ndarray, word_indices: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each query word with the trie's words that share its key, in batches bounded by letter count."""
        sorted_keys = self._half_keys[side]
        starts = np.searchsorted(sorted_keys, keys)
        matched = np.flatnonzero(sorted_keys.take(starts, mode="clip") == keys)
        counts = np.searchsorted(sorted_keys, keys[matched], "right") - starts[matched]
        batch_offsets = run_offsets(
            lengths_to_offsets(counts * lengths[matched])[:-1] // LETTERS_PER_BATCH
        )
        for batch_indices, batch_counts in zip(
            RaggedArray(matched, batch_offsets), RaggedArray(counts, batch_offsets)
        ):
            yield np.repeat(word_indices[batch_indices], batch_counts), self._by_half[
                side, concat_ranges(starts[batch_indices], batch_counts)
            ]


class TriePartitioner(_Trie):
    """Range-partitions the trie of a whole vocabulary by path, so that each partition fits in one task.

    ``boundaries`` are paths in ascending order. A leaf large enough to contain one or more boundaries is spread
    across the partitions on either side of them.
    """

    def __init__(self, boundaries: np.ndarray):
        self._cuts = boundaries

    def homes(self, words: WordBatch, hashes: np.ndarray) -> np.ndarray:
        """Return the partition that stores each word."""
        first_partitions, partition_counts = self._sections_at(words.paths)
        return first_partitions + hashes % partition_counts

    def visits(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (word index, partition) pairs for the partitions that each word's search reaches."""
        num_partitions = len(self._cuts) + 1
        encoded_pairs = [np.empty(0, np.int64)]
        for word_indices, nodes, _ in self._search(words):
            first_partitions, partition_counts = self._sections_at(
                nodes.view(np.uint64)
            )
            encoded_pairs.append(
                concat_ranges(
                    word_indices * num_partitions + first_partitions, partition_counts
                )
            )
        return np.divmod(np.unique(np.concatenate(encoded_pairs)), num_partitions)

    def _enter(
        self, level: int, nodes: np.ndarray, digits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Descend one level, stopping at subtrees that contain no boundary. A node's id is its subtree's smallest path."""
        min_paths = (
            nodes.view(np.uint64) | digits.view(np.uint64) << LEVEL_SHIFTS[level]
        )
        max_paths = min_paths | (np.uint64(1) << LEVEL_SHIFTS[level]) - np.uint64(1)
        has_boundary = np.searchsorted(self._cuts, min_paths) < np.searchsorted(
            self._cuts, max_paths, "right"
        )
        should_descend = has_boundary & (level < NUM_LEVELS - 1)
        return min_paths.view(np.int64), ~should_descend, should_descend

    def _sections_at(self, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_partitions = np.searchsorted(self._cuts, paths)
        return (
            first_partitions,
            np.searchsorted(self._cuts, paths, "right") - first_partitions + 1,
        )


def _leaf_keys(leaves: np.ndarray, half_hashes: np.ndarray) -> np.ndarray:
    return leaves << 32 | (half_hashes >> np.uint64(32)).view(np.int64)


def _letter_at(
    words: WordBatch, word_indices: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    return words.letters.values[
        words.letters.offsets[word_indices]
        + np.minimum(positions, words.lengths[word_indices])
    ]


def _check_single_edits(
    letters: RaggedArray,
    word_indices: np.ndarray,
    candidates: RaggedArray,
    shorter_by: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's first mismatch position, and whether one substitution or deletion there yields the candidate."""
    positions = concat_ranges(0, candidates.lengths)
    candidate_starts = candidates.offsets[:-1]
    query_offsets = (
        np.repeat(letters.offsets[word_indices], candidates.lengths) + positions
    )
    prefix_mismatches, suffix_mismatches = (
        letters.values.take(query_offsets + shift, mode="clip") != candidates.values
        for shift in (0, shorter_by)
    )
    first_mismatch = np.minimum.reduceat(
        np.where(prefix_mismatches, positions, len(positions)), candidate_starts
    )
    last_mismatch = np.maximum.reduceat(
        np.where(suffix_mismatches, positions, -1), candidate_starts
    )
    has_expected_length = (
        letters.offsets[word_indices + 1] - letters.offsets[word_indices]
        == candidates.lengths + shorter_by
    )
    return first_mismatch, has_expected_length & (
        last_mismatch < first_mismatch
        if shorter_by
        else last_mismatch == first_mismatch
    )
