"""NumPy views of Arrow columns, and the ragged-array idioms that the tasks share."""

import ctypes
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def release_memory() -> None:
    """Return freed memory to the system.

    Arrow and NumPy use separate allocators, which both hold on to it. A worker that serves one operator after
    another would otherwise grow to the sum of their peaks.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive runs of items whose sizes add up to at most ``limit``; a larger item goes alone."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def slice_by_bytes(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """``even_slices`` of a string or binary column, so that memory follows bytes and not rows."""
    return slice_by_size(pc.binary_length(values).fill_null(0).to_numpy(), limit)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column end to end, and the offsets of its values. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The memory of ``items`` between successive offsets, as one binary value each."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where each run starts when they are laid end to end, followed by the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for every pair, concatenated."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before in any column. The first row does."""
    heads = np.ones(len(columns[0]), bool)
    heads[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return heads


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs."""
    ordered = np.sort(values)
    starts = np.flatnonzero(run_start_mask(ordered))
    return ordered[starts], np.diff(starts, append=len(ordered))


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted values are among the sorted keys, and the positions of those that are."""
    positions = np.searchsorted(keys, wanted)
    found = positions < len(keys)
    found[found] = keys[positions[found]] == wanted[found]
    return found, positions[found]


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers: the output function of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(data: bytes, width: int) -> np.ndarray:
    """For each position, a hash of the ``width`` bytes (1 to 8) from there on. Its high bits are the good ones."""
    windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=1) << (
        64 - 8 * width
    )
    windows ^= windows >> 29
    windows *= np.uint64(0x9E3779B97F4A7C15)
    return windows


def pack_buckets(buckets: np.ndarray, records: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Records that are sorted by bucket, as a column of buckets and one binary parcel for each.

    Shuffling parcels costs a few bytes per record, where a row per record costs dozens.
    """
    starts = np.flatnonzero(run_start_mask(buckets))
    return pa.array(buckets[starts], pa.int64()), to_binary_column(
        records, np.append(starts, len(records))
    )


def unpack_buckets(
    column: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """The records of all parcels end to end, and the offsets of the parcels among them."""
    data, offsets = flatten_bytes(column.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
