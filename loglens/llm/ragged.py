"""Ragged arrays (flat values plus offsets) for vectorised processing of blocks of texts."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for a block's temporary arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 19


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any of the equal-length columns starts a new run of values."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


@dataclass(frozen=True)
class Ragged:
    """Ragged array where row `i` is `values[offsets[i]:offsets[i + 1]]`; rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> "Ragged":
        """Build from the bytes of a string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        lengths = self.offsets[1:][rows] - self.offsets[rows]
        return Ragged(
            self.values[ranges(self.offsets[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate each group of consecutive rows, delimited by `group_offsets`, into a row."""
        return Ragged(self.values, self.offsets[group_offsets])

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row for which `mask` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def windows(self, width: int) -> "Ragged":
        """Return the start indices in `values` of each row's sliding windows of size `width`."""
        counts = np.maximum(self.lengths - width + 1, 0)
        return Ragged(ranges(self.starts, counts), lengths_to_offsets(counts))

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding each row's raw bytes."""
        byte_offsets = self.offsets * self.values.itemsize
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def block_slices(sizes: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split rows into consecutive slices, each at most `block_bytes` plus its last row's size."""
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // block_bytes).tolist() or [0]
    return map(slice, starts, [*starts[1:], len(sizes)])


def byte_lengths(column: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for nulls."""
    return pc.binary_length(column).fill_null(0).to_numpy()


def map_blocks(
    func: Callable[[pa.Array], pa.Array],
    column: pa.Array,
    block_bytes: int = BLOCK_BYTES,
) -> pa.Array:
    """Apply a function to a column block by block to bound its memory usage."""
    blocks = block_slices(byte_lengths(column), block_bytes)
    return pa.concat_arrays([func(column[block]) for block in blocks])


def iter_with_memory_release[Batch](batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield each batch, then release unused memory that Arrow's memory pools would retain."""
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def iter_blocks(
    batches: Iterable[pa.Array], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Split batches into blocks, for cases where a full batch of results won't fit in memory."""
    for batch in iter_with_memory_release(batches):
        yield from (
            batch[block] for block in block_slices(byte_lengths(batch), block_bytes)
        )


def make_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
