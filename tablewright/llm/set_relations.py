"""Task-local index-level and answer-level skipping for the Jaccard similarity join.

Both follow Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join" (2017).
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from tablewright.llm import arrays

TOKENS_PER_PRODUCT = 4096


def similarity_margin(overlap, total_size, threshold: Fraction):
    """Return the exact integer margin by which two sets with this overlap and total size exceed the threshold.

    The margin is linear, so a pair's margin is the sum of its partial margins.
    """
    return (
        overlap * (threshold.numerator + threshold.denominator)
        - total_size * threshold.numerator
    )


def is_similar(overlap, size, other_size, threshold: Fraction):
    """Return whether sets with this overlap meet the Jaccard threshold. Accepts scalars, arrays or columns."""
    return similarity_margin(overlap, size + other_size, threshold) >= 0


def prefix_length(size: int, threshold: Fraction) -> int:
    """Return the prefix filter length: any similar set must share a token with a prefix this long."""
    return size - math.ceil(size * threshold) + 1


def probe_posting_list(
    probes: list[tuple], entries: list[tuple], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield pairs of groups that may contain similar sets whose first common token is this posting list's.

    Entries are sorted ``(size, position, group)`` tuples, so each size forms a block ordered by position.
    A later position lowers the maximum possible overlap, so once an entry fails, the rest of its block is
    skipped. Once the probe has too few remaining tokens for a size, all later blocks are skipped too.
    """
    blocks = [(size, list(block)) for size, block in groupby(entries, itemgetter(0))]
    for size, position, group in probes:
        for other_size, block in blocks:
            if not is_similar(size - position, size, other_size, threshold):
                break
            for _, other_position, other_group in block:
                if not is_similar(
                    other_size - other_position, size, other_size, threshold
                ):
                    break
                yield min(group, other_group), max(group, other_group)


class Relatives(NamedTuple):
    """Sets delta-encoded against a reference set, ``leader``.

    ``changes`` holds the added or removed tokens, ``owners`` the index of the set each change belongs to,
    and ``signs`` 1 for an addition or -1 for a removal.
    """

    leader: np.ndarray
    count: int
    changes: np.ndarray
    owners: np.ndarray
    signs: np.ndarray

    @classmethod
    def of(cls, leader: np.ndarray, differences: list[np.ndarray]) -> "Relatives":
        """Build from the leader's sorted tokens and each set's symmetric difference with the leader."""
        changes = np.concatenate(differences)
        owners = np.repeat(np.arange(len(differences)), list(map(len, differences)))
        return cls(
            leader,
            len(differences),
            changes,
            owners,
            np.where(arrays.find_sorted(leader, changes)[0], -1, 1),
        )

    def gains(self, tokens: np.ndarray) -> np.ndarray:
        """Return each set's overlap with the sorted ``tokens``, minus the leader's overlap with them."""
        found, _ = arrays.find_sorted(tokens, self.changes)
        return np.bincount(self.owners[found], self.signs[found], self.count).astype(
            np.int64
        )

    def change_matrix(self, tokens: np.ndarray) -> np.ndarray:
        """Return a matrix of change signs, with one row per set and one column per sorted token."""
        found, columns = arrays.find_sorted(tokens, self.changes)
        matrix = np.zeros((self.count, len(tokens)), np.float32)
        matrix[self.owners[found], columns] = self.signs[found]
        return matrix


def derive_overlaps(left: Relatives, right: Relatives) -> np.ndarray:
    """Compute all pairwise overlaps between the left and right sets from the overlap of their leaders.

    Only the leaders are intersected in full. That overlap is then adjusted for each set's few changes,
    and for the tokens changed in both sets of a pair.
    """
    leader_overlap = np.count_nonzero(arrays.find_sorted(left.leader, right.leader)[0])
    overlaps = (
        leader_overlap + left.gains(right.leader)[:, None] + right.gains(left.leader)
    )
    common_changes = np.intersect1d(left.changes, right.changes)
    for start in range(0, len(common_changes), TOKENS_PER_PRODUCT):
        tokens = common_changes[start : start + TOKENS_PER_PRODUCT]
        overlaps += (left.change_matrix(tokens) @ right.change_matrix(tokens).T).astype(
            np.int64
        )
    return overlaps
