"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Similar sets of about the same size have a small Hamming distance. The element domain is partitioned into enough parts
that, by the pigeonhole principle, two similar sets differ by at most ``tolerated`` elements in some part. Each part is
subdivided into ``cells``. For every way of omitting ``tolerated`` cells, a set gets one signature: a hash of its
elements in the remaining cells. Two similar sets therefore share a signature. Set sizes are grouped into bands that
use the same partitioning, and a pair is matched in the band of its larger set.

Using more parts than the pigeonhole bound requires has two benefits. First, similar sets share a minimum number of
signatures (the quorum), which filters out chance collisions. Second, it allows prefix filtering: signatures are sorted
rarest first in a global order, and each set keeps only a prefix long enough for a quorum to survive the allowed
differences. Both sets of a similar pair then keep their first common signatures. Signatures of empty cells and of
boilerplate sort last.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations

import numpy as np

from leadsieve.errors import InputError
from leadsieve.llm.ragged import RaggedArray, concat_ranges
from leadsieve.llm.text import splitmix64

# Multiplier on the number of parts required by a band's largest sets. A band covers all sizes of one bit length.
SPARE_PARTS_FACTOR = 1.5

# The quorum grows by one per DIFFERENCES_PER_VOTE allowed differences, since large sets collide by chance more often.
MIN_QUORUM = 2
DIFFERENCES_PER_VOTE = 8

# Among equally rare signatures, those with fewer elements than this sort later. Remaining ties favour the first cell
# subset of each part, since one difference can invalidate two signatures of the same part.
MIN_PART_ELEMENTS = 2
RANKS_PER_LEVEL = 2 * (MIN_PART_ELEMENTS + 1)

# Frequency level of an empty signature, higher than that of any element.
UBIQUITOUS_LEVEL = 127


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for finding sets with a Jaccard similarity of at least ``threshold``."""

    threshold: Fraction
    cells: int = 3
    tolerated: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 0 <= self.tolerated < self.cells:
            raise InputError(
                "The threshold must be above 0 and at most 1, and a signature must keep a cell"
            )

    def signatures(
        self, sets: RaggedArray, frequency_levels: np.ndarray
    ) -> tuple[RaggedArray, np.ndarray]:
        """Return the signatures to index each set by, and the frequency level of each signature's rarest element.

        Elements are 64-bit hashes. ``frequency_levels`` gives each element a level in [0, ``UBIQUITOUS_LEVEL``). Any
        levels that are consistent across sets preserve the :meth:`quorum` guarantee; accurate ones reduce the number
        of false-positive candidates.
        """
        set_indices, bands = self._bands(sets.lengths)
        numerator, denominator = self.threshold.as_integer_ratio()
        sizes = sets.lengths[set_indices]
        max_sizes = (1 << bands) - 1
        max_distances = (
            2 * max_sizes * (denominator - numerator) // (denominator + numerator)
        )
        part_counts = np.ceil(
            SPARE_PARTS_FACTOR
            * (max_distances + self._votes(max_sizes))
            / (self.tolerated + 1)
        ).astype(np.int64)
        signatures, ranks = self._enumerate(
            sets.take(set_indices),
            sets.holding(frequency_levels).take(set_indices).values,
            bands,
            part_counts,
        )
        in_prefix = self._first(
            ranks,
            part_counts,
            np.minimum(max_distances, self._differences(sizes)) + self._votes(sizes),
        )
        prefixes = ranks.holding(signatures).keep(in_prefix)
        counts = np.bincount(set_indices, prefixes.lengths, len(sets)).astype(np.int64)
        return (
            RaggedArray.of_lengths(splitmix64(prefixes.values), counts),
            ranks.values[in_prefix] // RANKS_PER_LEVEL,
        )

    def quorum(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of signatures that a set of each size shares with any similar set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return self._votes(sizes * numerator // denominator)

    @cached_property
    def _subsets(self) -> np.ndarray:
        return np.array(
            list(combinations(range(self.cells), self.cells - self.tolerated))
        )

    @cached_property
    def _spoiling_costs(self) -> np.ndarray:
        """The number of additional differences (0 or 1) needed to invalidate each successive signature of a part."""
        num_subsets, subset_size = self._subsets.shape
        invalidated_counts = [
            num_subsets - math.comb(self.cells - differences, subset_size)
            for differences in range(self.tolerated + 2)
        ]
        return np.diff(np.searchsorted(invalidated_counts, np.arange(num_subsets + 1)))

    def _differences(self, sizes: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return sizes * (denominator - numerator) // numerator

    def _votes(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many of a set's prefix signatures are guaranteed to occur in any similar set."""
        return MIN_QUORUM + self._differences(sizes) // DIFFERENCES_PER_VOTE

    def _bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (set index, band) for every band from a set's own to that of its largest possible match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        first_band, last_band = (
            np.frexp(size)[1].astype(np.int64)
            for size in (sizes, sizes * denominator // numerator)
        )
        counts = np.where(sizes > 0, last_band - first_band + 1, 0)
        return np.repeat(np.arange(len(sizes)), counts), concat_ranges(
            first_band, counts
        )

    def _enumerate(
        self,
        sets: RaggedArray,
        frequency_levels: np.ndarray,
        bands: np.ndarray,
        part_counts: np.ndarray,
    ) -> tuple[np.ndarray, RaggedArray]:
        """Return all signatures of each set, ordered by part, and their ranks in the global order."""
        cell_hashes = RaggedArray.of_lengths(
            np.zeros(part_counts.sum() * self.cells, np.uint64),
            part_counts * self.cells,
        )
        local_indices = (sets.values >> np.uint64(32)).view(np.int64) * np.repeat(
            cell_hashes.lengths, sets.lengths
        ) >> 32
        cell_indices = np.repeat(cell_hashes.offsets[:-1], sets.lengths) + local_indices
        min_levels = np.full(len(cell_hashes.values), UBIQUITOUS_LEVEL, np.int16)
        np.add.at(cell_hashes.values, cell_indices, sets.values)
        np.minimum.at(
            min_levels, cell_indices, frequency_levels.astype(min_levels.dtype)
        )
        cell_sizes = np.minimum(
            np.bincount(cell_indices, minlength=len(min_levels)), MIN_PART_ELEMENTS
        ).astype(min_levels.dtype)
        shortfall = np.maximum(
            MIN_PART_ELEMENTS - self._per_subset(np.add, cell_sizes), 0
        )
        ranks = (
            self._per_subset(np.minimum, min_levels) * RANKS_PER_LEVEL
            + 2 * shortfall
            + 1
        )
        ranks[:: len(self._subsets)] -= 1
        counts = part_counts * len(self._subsets)
        salts = splitmix64(concat_ranges(bands << 40, counts))
        return salts + self._per_subset(
            np.add, cell_hashes.values
        ), RaggedArray.of_lengths(ranks, counts)

    def _per_subset(self, ufunc: np.ufunc, cell_values: np.ndarray) -> np.ndarray:
        return ufunc.reduce(
            cell_values.reshape(-1, self.cells).T[self._subsets],
            axis=1,
            dtype=cell_values.dtype,
        ).T.ravel()

    def _first(
        self, ranks: RaggedArray, part_counts: np.ndarray, budgets: np.ndarray
    ) -> np.ndarray:
        """Return the prefix filter mask.

        A signature is kept if fewer than ``budgets`` differences could invalidate all signatures ranked before it.
        Ties are broken by position, which is the same for a signature in every set of its band.
        """
        order = np.argsort(ranks.owners() << 16 | ranks.values, kind="stable")
        by_part = np.argsort(order // len(self._subsets), kind="stable")
        costs = np.empty(len(order), np.int64)
        costs[by_part] = np.tile(self._spoiling_costs, part_counts.sum())
        preceding_costs = np.cumsum(costs) - costs
        in_prefix = np.empty(len(order), bool)
        in_prefix[order] = preceding_costs < np.repeat(
            preceding_costs[ranks.offsets[:-1]] + budgets, ranks.lengths
        )
        return in_prefix
