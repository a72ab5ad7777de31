"""Ragged arrays backed by flat NumPy arrays, with vectorized conversion to and from Arrow."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def with_lengths(cls, values: np.ndarray, lengths: ArrayLike) -> Ragged:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def with_owners(
        cls, values: np.ndarray, row_indices: np.ndarray, n_rows: int
    ) -> Ragged:
        """Build an array from each value's row index. ``row_indices`` must be in ascending order."""
        return cls(values, np.searchsorted(row_indices, np.arange(n_rows + 1)))

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: DTypeLike = np.uint8) -> Ragged:
        """View strings or binary values as packed numbers."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, array: pa.Array) -> Ragged:
        """Convert an Arrow list array, treating null lists as empty rows."""
        return cls.with_lengths(
            array.flatten().to_numpy(), array.value_lengths().fill_null(0).to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, row_indices: np.ndarray) -> Ragged:
        return Ragged.from_binary(self.to_binary().take(row_indices), self.values.dtype)

    def merged(self, row_offsets: np.ndarray) -> Ragged:
        """Concatenate the rows between each pair of consecutive ``row_offsets`` into one row."""
        return Ragged(self.values, self.offsets[row_offsets])

    def sums(self) -> np.ndarray:
        """Sum each row independently, so adjacent rows cannot affect the result."""
        is_nonempty = self.lengths > 0
        sums = np.zeros(len(self), np.result_type(self.values, np.int64))
        sums[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty], dtype=sums.dtype
        )
        return sums

    def padded(self, width: int, fill_value: int) -> np.ndarray:
        """Pad the rows into a dense matrix. No row may be longer than ``width``."""
        matrix = np.full((len(self), width), fill_value, self.values.dtype)
        matrix[np.arange(width) < self.lengths[:, None]] = self.values
        return matrix

    def to_binary(self) -> pa.Array:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets.buffers()[1], data]
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def value_counts(rows: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each row's distinct values in ascending order, along with their counts.

    Values must be integers from 0 to 2**32 - 1.
    """
    packed_keys, counts = np.unique(rows.owners << 32 | rows.values, return_counts=True)
    values = (packed_keys & 0xFFFFFFFF).astype(rows.values.dtype)
    return Ragged.with_owners(values, packed_keys >> 32, len(rows)), counts
