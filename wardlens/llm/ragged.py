"""Ragged arrays stored as NumPy values and offsets, matching Arrow's list layout."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search the sorted ``keys``; return the matches' indices in ``queries`` and ``keys``."""
    positions = np.searchsorted(keys, queries)
    in_bounds = np.flatnonzero(positions < len(keys))
    matched = in_bounds[keys[positions[in_bounds]] == queries[in_bounds]]
    return matched, positions[matched]


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[bounds[i]:bounds[i + 1]]``; rows cover all values."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from a numeric Arrow list array. Null lists become empty rows."""
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            pc.list_flatten(lists).to_numpy(zero_copy_only=False),
            sizes_to_offsets(sizes),
        )

    @classmethod
    def of_binary(cls, strings: pa.Array, dtype: np.dtype | str = "u1") -> "Ragged":
        """Build from non-null Arrow strings or binaries, reinterpreting the bytes as ``dtype``."""
        bounds = (
            sizes_to_offsets(pc.binary_length(strings).to_numpy())
            // np.dtype(dtype).itemsize
        )
        if not bounds[-1]:
            return cls(np.empty(0, dtype), bounds)
        strings = strings.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = strings.buffers()
        start_offset = np.frombuffer(offsets_buffer, np.int64, 1, 8 * strings.offset)[0]
        return cls(np.frombuffer(data_buffer, dtype, bounds[-1], start_offset), bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Values must be integers."""
        return np.diff(sizes_to_offsets(self.values)[self.bounds])

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order. Indices may repeat."""
        starts = self.bounds[indices]
        sizes = self.bounds[indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate rows ``group_offsets[i]:group_offsets[i + 1]`` into output row ``i``."""
        return Ragged(self.values, self.bounds[group_offsets])

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets_buffer = pa.array(
            self.bounds * self.values.itemsize, pa.int32()
        ).buffers()[1]
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets_buffer, data_buffer]
        )
