"""Variable-length rows stored as flat value and offset arrays, so NumPy calls vectorize over a whole batch."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the total length."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class RaggedArray:
    """Array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_binary(cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike) -> Self:
        """Read the bytes of each value in a binary or string column as a row. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        array = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Serialize each row as one binary value, which Spark can move without per-element processing."""
        offsets = self.offsets * self.values.itemsize
        values = np.ascontiguousarray(self.values)
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(values)],
        )

    def to_lists(self) -> pa.Array:
        """Convert each row to an Arrow list, so Spark can access its elements."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> Self:
        """Return an array with the same row offsets and the given values."""
        return type(self)(values, self.offsets)

    def take(self, row_indices: np.ndarray) -> Self:
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        return self.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def keep(self, mask: np.ndarray) -> Self:
        """Filter the values by ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, dtype: DTypeLike = None) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        totals = np.zeros(
            (len(self), *self.values.shape[1:]), dtype or self.values.dtype
        )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def counted(self) -> tuple[Self, np.ndarray]:
        """Return the sorted distinct values of each row and their counts within that row."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_boundary = np.ones(len(self.values) + 1, bool)
        np.not_equal(
            sorted_rows.values[1:], sorted_rows.values[:-1], out=is_boundary[1:-1]
        )
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return type(self)(
            sorted_rows.values[boundaries[:-1]],
            np.searchsorted(boundaries, self.offsets),
        ), np.diff(boundaries)
