"""NumPy helpers for vectorized operations on ragged arrays."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def _combine_chunks(array: pa.Array | pa.ChunkedArray) -> pa.Array:
    return array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows; row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(
        cls, array: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> Self:
        """View an Arrow string or binary array as rows of ``dtype``. Nulls become empty rows."""
        array = _combine_chunks(array).cast(pa.large_binary())
        array = array.fill_null(b"") if array.null_count else array
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, array: pa.Array | pa.ChunkedArray) -> Self:
        """Convert a numeric Arrow list array. Null lists become empty rows, null elements 0."""
        array = _combine_chunks(array)
        lengths = array.value_lengths().fill_null(0).to_numpy()
        return cls(array.flatten().fill_null(0).to_numpy(), lengths_to_offsets(lengths))

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> Self:
        """Build a ragged array from the rows of a matrix."""
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at ``indices``, in the given order."""
        starts = self.bounds[indices]
        lengths = self.bounds[indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def reduce(self, operation: np.ufunc, dtype: DTypeLike = np.float64) -> np.ndarray:
        """Reduce each row with ``operation``, returning 0 for empty rows."""
        non_empty = self.lengths > 0
        result = np.zeros(len(self), dtype)
        result[non_empty] = operation.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=dtype
        )
        return result

    def tally(self) -> tuple["Ragged", "Ragged"]:
        """Return each row's distinct values in ascending order, and their counts."""
        sorted_rows = Ragged(self.values.copy(), self.bounds)
        for row in range(len(self)):
            sorted_rows[row].sort()
        is_run_start = mark_run_starts(sorted_rows.values)
        is_run_start[self.bounds[:-1][self.lengths > 0]] = True
        distinct = sorted_rows.keep(is_run_start)
        counts = np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
        return distinct, Ragged(counts, distinct.bounds)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_matrix(self) -> np.ndarray:
        """Convert to a matrix. All rows must have the same length."""
        return self.values.reshape(len(self), len(self.values) // max(len(self), 1))
