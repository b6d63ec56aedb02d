"""Helpers for processing Arrow batches in size-bounded slices."""

from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_BYTES = 2 << 20
TOKEN_ID_DTYPE = np.dtype("<u4")


def iter_bounded_slices(
    values: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of at most ``max_bytes`` over a string or binary array. An oversized value gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_bounded_batches(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``max_bytes`` per batch, or a single oversized value."""
    for batch in batches:
        for row_slice in iter_bounded_slices(batch[column], max_bytes):
            yield batch[row_slice]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


class Ragged(NamedTuple):
    """A ragged array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, rows: Sequence[Sequence[int]], dtype: np.dtype) -> "Ragged":
        offsets = lengths_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
        return cls(np.fromiter(chain.from_iterable(rows), dtype, offsets[-1]), offsets)

    @classmethod
    def from_binary(cls, blobs: pa.Array, dtype: np.dtype = np.dtype("u1")) -> "Ragged":
        """View an Arrow string or binary array as rows of ``dtype`` values. Nulls become empty rows."""
        blobs = blobs.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = blobs.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            blobs.offset : blobs.offset + len(blobs) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // dtype.itemsize)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per row."""
        return self._blobs().cast(pa.binary())

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at ``indices``, in that order."""
        return Ragged.from_binary(self._blobs().take(indices), self.values.dtype)

    def join_rows(self, boundaries: np.ndarray) -> "Ragged":
        """Concatenate the rows between each pair of consecutive ``boundaries`` into a single row."""
        return Ragged(self.values, self.offsets[boundaries])

    def followed_by(self, other: "Ragged") -> "Ragged":
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def _blobs(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)
