"""Task-local suffix selection, sorting and comparison.

Only suffixes that start at an anchor are sorted. The anchor of a fixed-length window is its minimizer: the
position with the smallest hash among its leading positions. This depends only on the window's contents, so
equal windows have their anchors at the same offset. Two windows are therefore equal if and only if they match
from the anchor forward to the window end, and from the anchor backward to the window start.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tablewright.llm import arrays

POSITIONS_PER_STEP = 1 << 16


def lead_bytes(window: int) -> int:
    """Return the minimum number of bytes from a window's anchor to its end."""
    return max(1, window // 4)


def find_anchors(data: bytes, window: int) -> Iterator[tuple[int, int, int]]:
    """Yield each anchor's position, with the start of the first and the end of the last window that selects it."""
    lead_length = lead_bytes(window)
    num_windows = len(data) - window + 1
    num_candidates = window - lead_length + 1
    for base in range(0, num_windows, POSITIONS_PER_STEP):
        count = min(POSITIONS_PER_STEP, num_windows - base)
        min_hashes = (
            arrays.window_hashes(
                data[base : base + count + window - 1], min(lead_length, 8)
            )
            >> 32
            << 32
        )
        min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
        covered = 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        run_starts = np.flatnonzero(arrays.run_start_mask(min_hashes[:count]))
        positions = min_hashes[run_starts].astype(np.uint32).tolist()
        starts = (run_starts + base).tolist()
        for position, start, next_start in zip(
            positions, starts, [*starts[1:], base + count]
        ):
            yield base + position, start, next_start - 1 + window


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix (Bentley and Sedgewick, 1997).

    The matrix width must be a multiple of 8. Each segment is partitioned three ways on one 8-byte key of a
    random pivot, and only the equal partition advances to the next key. All segments at the same recursion
    depth are partitioned together.
    """
    keys = strings.view(">u8").astype(np.uint64)
    rng = np.random.default_rng(0)
    order = np.arange(len(keys))
    starts, sizes, depths = np.array([[0], [len(keys)], [0]])
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        indices = arrays.ranges(starts, sizes)
        row_keys = keys[order[indices], np.repeat(depths, sizes)]
        pivots = np.repeat(keys[order[starts + rng.integers(sizes)], depths], sizes)
        partition_ids = (
            np.repeat(3 * np.arange(len(sizes)), sizes)
            + (row_keys >= pivots)
            + (row_keys > pivots)
        )
        order[indices] = order[indices[np.argsort(partition_ids, kind="stable")]]
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + (0, 1, 0)).ravel()
    return order


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of each pair of corresponding rows."""
    mismatches = left != right
    return np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), mismatches.shape[1]
    )


def build_padded_matrix(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Build a matrix with one byte range per row, zero-padded to ``width`` rounded up to a multiple of 8."""
    width = -(-width // 8) * 8
    rows = np.lib.stride_tricks.sliding_window_view(
        np.append(data, np.zeros(width, np.uint8)), width
    )[starts]
    rows *= np.arange(width) < lengths[:, None]
    return rows


class SortedStrings(NamedTuple):
    """Each string's rank in sorted order (``places``), and the LCP array of adjacent ranks (``shared``)."""

    places: np.ndarray
    shared: np.ndarray

    @classmethod
    def of(cls, strings: np.ndarray) -> "SortedStrings":
        order = multikey_quicksort(strings)
        sorted_strings = strings[order]
        return cls(
            np.argsort(order),
            np.append(
                0, common_prefix_lengths(sorted_strings[1:], sorted_strings[:-1])
            ),
        )

    def classes(self, rows: np.ndarray, length: int) -> np.ndarray:
        """Return equivalence class ids that group the given rows by their first ``length`` bytes."""
        return np.cumsum(self.shared < length)[self.places[rows]]


def find_duplicate_windows(
    suffixes: np.ndarray,
    prefixes: np.ndarray,
    before: np.ndarray,
    after: np.ndarray,
    window: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor offset within a window, yield the offset, the anchors whose window at that offset is
    duplicated among the input anchors, and one representative anchor per distinct window.

    ``prefixes`` holds the ``before`` bytes preceding each anchor, reversed. ``suffixes`` holds the
    ``after`` bytes starting at the anchor.
    """
    sorted_suffixes = SortedStrings.of(suffixes)
    sorted_prefixes = SortedStrings.of(prefixes)
    for offset in range(window - lead_bytes(window) + 1):
        rows = np.flatnonzero((before >= offset) & (after >= window - offset))
        window_ids = sorted_suffixes.classes(
            rows, window - offset
        ) << 32 | sorted_prefixes.classes(rows, offset)
        order = np.argsort(window_ids)
        rows = rows[order]
        is_first = arrays.run_start_mask(window_ids[order])
        yield offset, rows[~(is_first & np.roll(is_first, -1))], rows[is_first]
