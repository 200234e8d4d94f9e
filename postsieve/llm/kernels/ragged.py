"""Ragged arrays: variable-length sequences stored as a flat array plus offsets."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def partition_by_size(sizes: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Partition items into contiguous `(start, stop)` ranges of similar total size.

    A partition may exceed `target_size`, but by less than the size of its last item.
    """
    offsets = lengths_to_offsets(sizes)
    n_partitions = max(1, -(-int(offsets[-1]) // target_size))
    starts = np.searchsorted(
        offsets[:-1], np.arange(n_partitions) * (offsets[-1] / n_partitions)
    )
    bounds = np.unique(np.append(starts, len(sizes))).tolist()
    return list(zip(bounds, bounds[1:]))


@dataclass(frozen=True)
class Ragged:
    """Ragged array whose row `i` is `values[offsets[i]:offsets[i + 1]]`. Rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_lists(cls, rows: Sequence[Sequence[int]]) -> Self:
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        return cls.from_lengths(
            np.fromiter(chain.from_iterable(rows), np.int32), lengths
        )

    @classmethod
    def from_arrow(cls, rows: pa.Array) -> Self:
        """Create a zero-copy view of numeric lists or string bytes. Rows must not be null."""
        if pa.types.is_list(rows.type):
            values = rows.values.to_numpy()
            offsets = rows.offsets.to_numpy().astype(np.int64)
        else:
            rows = rows.cast(pa.large_binary())
            _, offset_buffer, data = rows.buffers()
            values = np.frombuffer(data or b"", np.uint8)
            offsets = np.frombuffer(offset_buffer, np.int64)[
                rows.offset : rows.offset + len(rows) + 1
            ]
        return cls(values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def row_numbers(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in `values`."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row where `mask` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def sums(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def rows(self) -> list[np.ndarray]:
        return np.split(self.values, self.offsets[1:])[:-1]

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def take(self, rows: np.ndarray) -> "Ragged":
        lengths = self.lengths[rows]
        return Ragged.from_lengths(
            self.values[concat_ranges(self.offsets[rows], lengths)], lengths
        )

    def spell(self, codes: "Ragged") -> "Ragged":
        """Dictionary-decode `codes`, expanding each code to the row it indexes in this array."""
        parts = self.take(codes.values)
        return Ragged(parts.values, parts.offsets[codes.offsets])

    def followed_by(self, other: "Ragged") -> "Ragged":
        offsets = np.append(self.offsets, other.offsets[1:] + self.offsets[-1])
        return Ragged(np.append(self.values, other.values), offsets)

    def to_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        offset_buffer = pa.py_buffer(self.offsets * self.values.itemsize)
        data = pa.py_buffer(self.values)
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offset_buffer, data]
        )
