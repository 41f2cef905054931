"""Simple-8b encoding of unsigned 32-bit integers (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of each 64-bit word select the count and bit width of the values packed into the other sixty. A
value that would force wider slots on its neighbours is escaped: its slot holds 0 and the value goes to a separate
list. All other values are stored incremented by one. Words never span blocks, and each block has offsets into the
words and the escapes, so any range of blocks can be decoded independently in one vectorized pass.
"""

from dataclasses import dataclass

import numpy as np

from leadsieve.llm.ragged import concat_ranges

# Bits per value and values per word, for selectors 0 to 15.
BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)
VALUES_PER_WORD = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_SHIFT = np.uint64(60)

VALUES_PER_BLOCK = 512

# Wider values are escaped, so at least four values fit in a word.
WIDEST_SLOT = 15


@dataclass(frozen=True)
class PackedArray:
    """Encoded array of ``size`` values. Both offset arrays have one entry per block, followed by the total."""

    size: int
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    def unpack(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the values from ``start`` up to ``stop``, decoding only the blocks that contain them."""
        stop = self.size if stop is None else min(stop, self.size)
        start_block = min(start, stop) // VALUES_PER_BLOCK
        stop_block = -(-stop // VALUES_PER_BLOCK)
        words = self.words[
            self.word_offsets[start_block] : self.word_offsets[stop_block]
        ]
        selectors = words >> SELECTOR_SHIFT
        counts = VALUES_PER_WORD[selectors]
        masks = (np.uint64(1) << BIT_WIDTHS[selectors]) - np.uint64(1)
        slots = (np.repeat(words, counts) >> _slot_shifts(selectors)) & np.repeat(
            masks, counts
        )
        values = (slots - np.uint64(1)).astype("<u4")
        values[slots == 0] = self.escapes[
            self.escape_offsets[start_block] : self.escape_offsets[stop_block]
        ]
        return values[
            start
            - start_block * VALUES_PER_BLOCK : stop
            - start_block * VALUES_PER_BLOCK
        ]


def pack(values: np.ndarray, max_slot_bits: int = WIDEST_SLOT) -> PackedArray:
    """Encode ``values`` greedily, packing as many consecutive values as possible into each word."""
    slots = values.astype(np.uint64) + np.uint64(1)
    escape_positions = np.flatnonzero(slots >> np.uint64(max_slot_bits))
    slots[escape_positions] = 0
    block_boundaries = np.append(
        np.arange(0, len(values), VALUES_PER_BLOCK), len(values)
    )
    selectors = _densest_selectors(slots)
    starts = _word_starts(selectors, block_boundaries)
    selectors = selectors[starts]
    words = (
        np.bitwise_or.reduceat(slots << _slot_shifts(selectors), starts)
        | selectors.astype(np.uint64) << SELECTOR_SHIFT
    )
    escapes = values[escape_positions].astype(np.min_scalar_type(values.max(initial=0)))
    offsets = (
        np.searchsorted(positions, block_boundaries).astype(np.uint32)
        for positions in (starts, escape_positions)
    )
    return PackedArray(len(values), *offsets, words, escapes)


def _slot_shifts(selectors: np.ndarray) -> np.ndarray:
    """Return the bit offset of every slot in the words with the given selectors."""
    counts = VALUES_PER_WORD[selectors]
    return concat_ranges(0, counts).view(np.uint64) * np.repeat(
        BIT_WIDTHS[selectors], counts
    )


def _densest_selectors(slots: np.ndarray) -> np.ndarray:
    """For each position, return the selector that packs the most values from there without crossing a block."""
    sentinel_width = 64
    bit_lengths = np.full(
        -(-len(slots) // VALUES_PER_BLOCK) * VALUES_PER_BLOCK, sentinel_width, np.uint8
    )
    bit_lengths[: len(slots)] = np.frexp(slots.view(np.int64))[1]
    max_widths = bit_lengths.reshape(-1, VALUES_PER_BLOCK)
    window_size = 1
    selectors = np.full(max_widths.shape, len(VALUES_PER_WORD) - 1, np.uint8)
    for count, width in zip(
        VALUES_PER_WORD[-2::-1].tolist(), BIT_WIDTHS[-2::-1].tolist()
    ):
        step, window_size = count - window_size, count
        max_widths[:, :-step] = np.maximum(max_widths[:, :-step], max_widths[:, step:])
        max_widths[:, -step:] = sentinel_width
        fits = max_widths <= width
        if not fits.any():
            break
        selectors -= fits
    return selectors.ravel()[: len(slots)]


def _word_starts(selectors: np.ndarray, block_boundaries: np.ndarray) -> np.ndarray:
    """Return the position of each word's first value, scanning all blocks in lockstep."""
    is_start = np.zeros(len(selectors), bool)
    positions = block_boundaries[:-1]
    ends = block_boundaries[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + VALUES_PER_WORD[selectors[positions]]
        positions, ends = positions[positions < ends], ends[positions < ends]
    return np.flatnonzero(is_start)
