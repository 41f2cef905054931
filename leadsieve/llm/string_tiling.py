"""Greedy string tiling (Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching", 1993)."""

from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from leadsieve.llm.text import RollingHash


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_length: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to ``min_length``, and return the tiles.

    Each token belongs to at most one tile, and tiles may appear in any order. Ties between runs of equal length are
    broken by position in the pattern, then by position in the text.
    """
    pattern_seq = _TokenSequence(pattern)
    text_seq = _TokenSequence(text)
    tiles = []
    max_length = min(len(pattern), len(text))
    while length := _longest_match(pattern_seq, text_seq, min_length, max_length):
        starts_by_hash = defaultdict(deque)
        for start, digest in zip(*text_seq.windows(length)):
            starts_by_hash[digest].append(start)
        for start, digest in zip(*pattern_seq.windows(length)):
            while starts_by_hash[digest] and pattern_seq.is_free(start, length):
                text_start = starts_by_hash[digest].popleft()
                if (
                    text_seq.is_free(text_start, length)
                    and (pattern[start:][:length] == text[text_start:][:length]).all()
                ):
                    pattern_seq.marked[start : start + length] = text_seq.marked[
                        text_start : text_start + length
                    ] = True
                    tiles.append(Tile(start, text_start, length))
        max_length = length - 1
    return tiles


class _TokenSequence:
    """A token sequence with a mask of the tokens already covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.marked = np.zeros(len(tokens), bool)
        self._hash = RollingHash(tokens)

    def windows(self, length: int) -> tuple[list[int], list[int]]:
        """Return the start offsets and hashes of all windows that contain no marked token."""
        marked_counts = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return starts.tolist(), self._hash.between(starts, starts + length).tolist()

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window is unmarked. No tile is shorter than it, so checking both endpoints is enough."""
        return not (self.marked[start] or self.marked[start + length - 1])


def _longest_match(
    pattern_seq: _TokenSequence,
    text_seq: _TokenSequence,
    min_length: int,
    max_length: int,
) -> int:
    """Binary search for the longest match length. Check the bounds first, since a full copy or no match is typical."""

    def has_match(length: int) -> bool:
        return not set(pattern_seq.windows(length)[1]).isdisjoint(
            text_seq.windows(length)[1]
        )

    if max_length < min_length or not has_match(min_length):
        return 0
    if has_match(max_length):
        return max_length
    while max_length - min_length > 1:
        mid = (min_length + max_length) // 2
        min_length, max_length = (
            (mid, max_length) if has_match(mid) else (min_length, mid)
        )
    return min_length
