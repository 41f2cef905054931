"""Bitmap sketches that prune dissimilar pairs of sets without comparing their elements.

Each element flips one bit, so the Hamming distance between two bitmaps is a lower bound on the size of the sets'
symmetric difference (Sandes, Teodoro and Melo, "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise
Operations", 2020). A bitmap's length is a power of two, with two to four bits per element. XOR-folding its two halves
gives the next shorter bitmap.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from leadsieve.llm.ragged import RaggedArray


def parity_sketches(sets: RaggedArray) -> RaggedArray:
    """Return the bitmap of each set of 64-bit hashes, as 64-bit words."""
    lengths = _words(sets.lengths)
    sketches = RaggedArray.of_lengths(np.zeros(lengths.sum(), np.uint64), lengths)
    word_indices = (sets.values >> np.uint64(6)).view(np.int64) & np.repeat(
        lengths - 1, sets.lengths
    )
    bit_masks = np.uint64(1) << (sets.values & np.uint64(63))
    np.bitwise_xor.at(
        sketches.values,
        np.repeat(sketches.offsets[:-1], sets.lengths) + word_indices,
        bit_masks,
    )
    return sketches


def find_candidate_pairs(
    sketches: RaggedArray,
    sizes: np.ndarray,
    probe_rows: np.ndarray,
    build_rows: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe row with the ``build_rows`` that pass the size and bitmap filters, if there are any."""
    numerator, denominator = threshold.as_integer_ratio()
    build_rows = build_rows[np.argsort(sizes[build_rows], kind="stable")]
    min_sizes = -(-sizes * numerator // denominator)
    build_sizes = sizes[build_rows]
    starts = np.searchsorted(build_sizes, min_sizes)
    ends = np.searchsorted(build_sizes, sizes * denominator // numerator, "right")
    lengths = _words(min_sizes[probe_rows])
    for length in np.unique(lengths):
        group = probe_rows[lengths == length]
        offset = starts[group].min()
        build_sketches = np.ascontiguousarray(
            _fold_sketches(
                sketches.take(build_rows[offset : ends[group].max()]), length
            ).T
        )
        for probe_row, probe_sketch, start, end in zip(
            group,
            _fold_sketches(sketches.take(group), length),
            starts[group],
            ends[group],
        ):
            hamming_distances = np.bitwise_count(
                build_sketches[:, start - offset : end - offset] ^ probe_sketch[:, None]
            ).sum(0, np.int64)
            is_candidate = hamming_distances * (denominator + numerator) <= (
                sizes[probe_row] + build_sizes[start:end]
            ) * (denominator - numerator)
            if is_candidate.any():
                yield probe_row, build_rows[start:end][is_candidate]


def _words(sizes: np.ndarray) -> np.ndarray:
    return 1 << np.maximum(np.frexp(sizes)[1].astype(np.int64) - 5, 0)


def _fold_sketches(sketches: RaggedArray, length: int) -> np.ndarray:
    """XOR-fold each bitmap into a row of ``length`` words. Every bitmap must be at least that long."""
    return np.bitwise_xor.reduceat(
        sketches.values.reshape(-1, length), sketches.offsets[:-1] // length
    )
