"""Vectorized NumPy utilities for the code points, words and word n-grams of a batch of texts."""

import sys
import unicodedata
from dataclasses import dataclass
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash

from leadsieve.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

# Base of the Karp-Rabin hash, modulo 2 ** 64. It is odd, so it has a modular inverse.
HASH_BASE = 0xD1342543DE82EF95
INVERSE_HASH_BASE = pow(HASH_BASE, -1, 2**64)
NUM_CACHED_POWERS = 1 << 18

# Long, highly regular strings can collide under the polynomial hash, so longer words fall back to xxHash.
MAX_POLYNOMIAL_LENGTH = 64

# Unicode has no letters or digits beyond its first four planes.
LETTER_PLANES_END = 0x40000

# Unicode blocks of scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana, and Han.
UNSPACED_BLOCKS = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x3FFFF),
)


class CharClass(IntEnum):
    """Ordered character classes. Values >= ``DIGIT`` are word characters, and values >= ``LETTER`` are letters."""

    SPACE = 0
    SYMBOL = 1
    DIGIT = 2
    MARK = 3
    LETTER = 4
    CAPITAL = 5


@dataclass(frozen=True)
class WordHashes:
    """The 64-bit word hashes of each text, with each word's start and end offsets into the batch's code points."""

    hashes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray


class RollingHash:
    """Karp-Rabin prefix hashes of a sequence, which give the hash of any contiguous range in constant time."""

    def __init__(self, values: np.ndarray):
        size = len(values)
        powers, self._rewind = (
            (
                _get_cached_powers(base)[:size]
                if size <= NUM_CACHED_POWERS
                else _compute_powers(base, size)
            )
            for base in (HASH_BASE, INVERSE_HASH_BASE)
        )
        self._prefixes = np.zeros(size + 1, np.uint64)
        np.cumsum(powers * values, out=self._prefixes[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._prefixes[ends] - self._prefixes[starts]) * self._rewind[starts]


@cache
def kinds() -> np.ndarray:
    """Return a lookup table from code point to :class:`CharClass`."""
    categories = np.zeros(sys.maxunicode + 1, "S2")
    categories[:LETTER_PLANES_END] = [
        unicodedata.category(chr(code_point)) for code_point in range(LETTER_PLANES_END)
    ]
    table = np.full(len(categories), CharClass.SYMBOL, np.uint8)
    for prefix, char_class in {
        b"Z": CharClass.SPACE,
        b"N": CharClass.DIGIT,
        b"M": CharClass.MARK,
        b"L": CharClass.LETTER,
    }.items():
        table[categories.astype("S1") == prefix] = char_class
    table[categories == b"Lu"] = CharClass.CAPITAL
    table[ord("\t") : ord("\r") + 1] = CharClass.SPACE
    return table


@cache
def lower_case() -> np.ndarray:
    """Return a lookup table from code point to its lowercase form."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase = np.flatnonzero(kinds() == CharClass.CAPITAL)
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table


@cache
def unspaced() -> np.ndarray:
    """Return a mask over all code points that is true for word characters in ``UNSPACED_BLOCKS``."""
    table = np.zeros(sys.maxunicode + 1, bool)
    for first, last in UNSPACED_BLOCKS:
        table[first : last + 1] = True
    return table & (kinds() >= CharClass.DIGIT)


def decode_strings(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode a text column to Python strings. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    return [
        raw.decode(errors="replace") if raw else ""
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def to_code_points(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Return the code points of each text, with a trailing newline so that no word spans two texts."""
    values = decode_strings(texts)
    code_points = np.frombuffer("\n".join([*values, ""]).encode("utf-32-le"), "<u4")
    return RaggedArray.of_lengths(
        code_points, np.array([len(value) + 1 for value in values], np.int64)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a pseudorandom bijection on 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def words(
    text: RaggedArray, is_word_char: np.ndarray, is_standalone: np.ndarray | None = None
) -> WordHashes:
    """Split the output of :func:`to_code_points` into words and hash them.

    A word is a maximal run where ``is_word_char`` is true. A word character flagged ``is_standalone`` is its own word.
    """
    boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
    if is_standalone is not None and is_standalone.any():
        splits = (
            np.flatnonzero(
                is_word_char[:-1]
                & is_word_char[1:]
                & (is_standalone[:-1] | is_standalone[1:])
            )
            + 1
        )
        boundaries = np.sort(np.concatenate([boundaries, splits, splits]))
    starts, ends = boundaries[::2], boundaries[1::2]
    hashes = RollingHash(text.values + np.uint32(1)).between(starts, ends)
    for i in np.flatnonzero(ends - starts > MAX_POLYNOMIAL_LENGTH):
        hashes[i] = xxhash.xxh3_64_intdigest(text.values[starts[i] : ends[i]])
    return WordHashes(
        RaggedArray(splitmix64(hashes), np.searchsorted(starts, text.offsets)),
        starts,
        ends,
    )


def ngram_hashes(tokens: RaggedArray, n: int) -> RaggedArray:
    """Return the hash of the n-gram starting at each token, truncated at the end of its row."""
    positions = concat_ranges(
        lengths_to_offsets(tokens.lengths + n - 1)[:-1], tokens.lengths
    )
    size = len(tokens.values) + len(tokens) * (n - 1)
    padded = np.zeros(size + n, np.uint64)
    hashes = np.zeros(size, np.uint64)
    padded[positions] = tokens.values
    for offset, multiplier in enumerate(splitmix64(np.arange(n)) | np.uint64(1)):
        hashes += padded[offset : offset + size] * multiplier
    return tokens.holding(splitmix64(hashes[positions]))


def count_remaining_tokens(tokens: RaggedArray) -> np.ndarray:
    """Return the number of tokens from each token to the end of its row, inclusive."""
    return np.repeat(tokens.offsets[1:], tokens.lengths) - np.arange(len(tokens.values))


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


@cache
def _get_cached_powers(base: int) -> np.ndarray:
    return _compute_powers(base, NUM_CACHED_POWERS)
